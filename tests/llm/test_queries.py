"""The corpus queries as a user calls them: on stored tables, with every column they return.

The texts are made up, addresses included.
"""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentence
from tests.llm.test_duplicates import classes
from tests.llm.test_language import SYLLABLES, text_in
from tests.llm.test_licenses import places
from tests.llm.test_mixing import WORD, targets
from tests.llm.test_packing import VOCABULARY
from tests.llm.test_privacy import plain_spans
from tests.llm.test_quality import GOOD, counts
from tests.llm.test_search import expected
from tidewater.llm import duplicates, language, licenses, mixing, packing, phrases, privacy, quality, ranking, repeats, scoring, search, sharding

needs_tokenizer = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a tokenizer file")

EMPTY = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    base = sentence(rng, 200, 10**6)
    mail = ["call +47 22 33 44 55 or jo@x.org", "10.0.0.1 and 4111 1111 1111 1111, é a@b.org", "MIT License and the Apache License", GOOD]
    return ODD_TEXTS + mail + [base, base + " end", base] + [text_in(rng, lang, 40) for _ in range(40) for lang in SYLLABLES]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, texts)
    first = len(texts) - 40 * len(SYLLABLES)
    names = F.array(*map(F.lit, SYLLABLES))
    lang = F.when(F.col("doc_id") >= first, F.get(names, ((F.col("doc_id") - first) % len(SYLLABLES)).cast("int")))
    docs.withColumn("lang", lang).write.parquet(f"{path}/documents.parquet")
    return path


def rows(query, spark, folder, texts):
    found = {r["doc_id"]: r.asDict() for r in query(spark, folder).collect()}
    assert sorted(found) == list(range(len(texts)))
    return [found[i] for i in range(len(texts))]


def test_personal_data(spark, folder, texts):
    for text, r in zip(texts, rows(privacy.document_personal_data, spark, folder, texts)):
        spans = plain_spans(text)
        kinds = Counter(kind for kind, *_ in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [kinds[k] for k in ("email", "ip", "card", "phone")]
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert r["spans"].startswith(joined) and r["spans"].count(":") == 2 * (len(spans) + r["n_terms"])


def test_shards(spark, folder, texts):
    table = sharding.fill_table(sharding.SHARDS)
    for r in rows(sharding.document_shards, spark, folder, texts):
        assert r["shard"] == sharding.SHARDS[table[r["slot"]]]


def test_slots_are_claimed_in_turn_by_preference():
    names, size = ["a", "b", "c"], 11
    orders = []
    for name in names:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        first, step = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big") % (size - 1) + 1
        orders.append([(first + i * step) % size for i in range(size)])
    owner = {}
    while len(owner) < size:
        shard = len(owner) % len(names)
        owner[next(slot for slot in orders[shard] if slot not in owner)] = shard
    assert sharding.fill_table(names, size) == [owner[slot] for slot in range(size)]


def test_scores(spark, folder, texts):
    for text, r in zip(texts, rows(scoring.document_scores, spark, folder, texts)):
        assert r["n_words"] == len(WORD.findall(text or "")) and (r["score"] is None) == (r["n_words"] == 0)


def test_quality(spark, folder, texts):
    for text, r in zip(texts, rows(quality.document_quality, spark, folder, texts)):
        n_words, *others = counts(text)
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [n_words, *others]
        assert r["base_failed"] == (n_words < 10 or 100 * others[-1] > 20 * n_words)
        assert not (r["base_failed"] and r["kept"])
        assert r["kept"] or text != GOOD


def test_duplicate_classes(spark, folder, texts):
    assert [r["class_id"] for r in rows(duplicates.document_classes, spark, folder, texts)] == classes(texts)


def test_licenses(spark, folder, texts):
    for text, r in zip(texts, rows(licenses.document_licenses, spark, folder, texts)):
        n_words, found = places(text)
        at = [word for word, _ in found]
        base = {label for _, label in found}
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (n_words, len(at), min(at, default=None), max(at, default=None))
        assert r["base_labels"] == ",".join(sorted(base))
        labels = [label for label in r["labels"].split(",") if label]
        assert labels == sorted(set(labels)) and base <= set(labels)
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(labels)


def test_languages(spark, folder, texts):
    found, right = rows(language.document_languages, spark, folder, texts), []
    for i, (text, r) in enumerate(zip(texts, found)):
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= r["score"] <= 1
        place = i - (len(texts) - 40 * len(SYLLABLES))
        if r["held_out"] and place >= 0:
            right.append(r["lang_pred"] == list(SYLLABLES)[place % len(SYLLABLES)])
    assert sum(right) >= 0.9 * len(right) > 0


@needs_tokenizer
def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(pieces) == list(range(len(texts)))
    for i, own in pieces.items():
        ids, at = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2], 0
        for n, r in enumerate(sorted(own, key=lambda r: r["piece"])):
            part = ids[at:at + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            assert n == 0 or r["length"] == 1024
            at += r["length"]
        assert at == len(ids) and (len(own) == 1 or len(ids) > 1024)
    for places_ in sequences.values():
        end = 0
        for offset, length in sorted(places_):
            assert offset == end
            end += length
        assert end <= 1024


def test_source_mix(spark, folder, texts):
    source, sizes = [("a", "b", "c", None)[i % 4] for i in range(len(texts))], defaultdict(int)
    for s, text in zip(source, texts):
        sizes[s] += len(WORD.findall(text or ""))
    want, taken = targets(sizes), defaultdict(int)
    for s, text, r in zip(source, texts, rows(mixing.source_mix, spark, folder, texts)):
        assert (r["size"], r["source_size"], r["target"]) == (len(WORD.findall(text or "")), sizes[s], pytest.approx(want[s]))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
    assert all(taken[s] == pytest.approx(target, rel=0.05) for s, target in want.items())


def test_nearest_embeddings(spark, tmp_path):
    rng = random.Random(13)
    vectors = [(i, [float(rng.randint(-8, 8)) / 16 for _ in range(8)]) for i in range(220)] + [(250, None), (300, [float("nan")] * 8)]
    spark.createDataFrame(vectors, EMPTY["embeddings"]).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = sorted(map(tuple, search.nearest_embeddings(spark, str(tmp_path)).collect()))
    assert found == expected([v for v in vectors if v[0] % 50 == 0], vectors, 5)


@pytest.mark.parametrize("query", [
    privacy.document_personal_data, sharding.document_shards, scoring.document_scores, quality.document_quality, duplicates.document_classes,
    licenses.document_licenses, language.document_languages, pytest.param(packing.packed_documents, marks=needs_tokenizer), search.nearest_embeddings, mixing.source_mix,
    repeats.document_repeats, ranking.documents_for_benchmark, phrases.document_phrases,
])
def test_empty_tables(spark, tmp_path, query):
    for name, schema in EMPTY.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
