from __future__ import annotations

import os
import random

import pytest

from tests.llm.rows import documents, some_texts, with_clashes
from tidewater.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a tokenizer file")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def test_encoder_gives_the_tokenizers_ids(tokenizer):
    with open(VOCABULARY, encoding="utf-8") as file:
        encode = packing.byte_level_encoder(file.read())
    rng = random.Random(2)
    signs = [*"ab '’sS09\n\t\r\x0b\x85\xa0éß漢🙂_-$", "<|endoftext|>", "'ll", "\x00", "  "]
    for _ in range(2000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 30)))
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\u3000", " \n\t"])
def test_encoder_survives_very_long_white_space(tokenizer, space):
    with open(VOCABULARY, encoding="utf-8") as file:
        encode = packing.byte_level_encoder(file.read())
    for text in ("a" + space * 2_000_000 + "b", space * 12_000, "é " + space * 12_000 + "'s" + space * 12_000 + "<|endoftext|>x"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_document(spark, tokenizer):
    import numpy as np

    texts = some_texts(200)
    docs = with_clashes(documents(spark, texts), "ids", "piece").repartition(3)
    rows = packing.pack(docs, VOCABULARY).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_document[i], key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert np.concatenate([np.frombuffer(p["ids"], "<u4") for p in pieces]).tolist() == ids
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert all(p["length"] == 1024 for p in pieces[1:]) and len(pieces) == -(-len(ids) // 1024)
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda r: r["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 1024
    assert packing.pack(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("most_open", [16, 4096])
def test_little_space_is_lost(most_open):
    rng = random.Random(3)
    lengths = [rng.randint(1, 1024) for _ in range(20_000)]
    bins = packing.OpenSequences(1024, most_open)
    for length in lengths:
        bins.place(length)
        assert bins.count <= most_open
    assert bins.made < 1.1 * sum(lengths) / 1024
