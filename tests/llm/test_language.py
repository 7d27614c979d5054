from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents, with_clashes
from tidewater.llm import language

SYLLABLES = {"aa": ["ba", "ko", "ti", "ru"], "bb": ["sch", "ung", "ei", "ber"], "cc": ["ción", "ñe", "os", "qui"]}


def text_in(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(7)
    return [(lang, text_in(rng, lang, rng.randint(3, 80))) for _ in range(60) for lang in SYLLABLES]


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(1)
    counts, scores, steps = np.array([3, 0, 4, 1]), rng.normal(size=(8, 3)), rng.normal(size=(3, 3))
    likely, pairs, at = np.zeros((8, 3)), np.zeros((3, 3)), 0
    for n in counts:
        paths = list(itertools.product(range(3), repeat=int(n)))
        weights = [np.exp(sum(scores[at + i, k] for i, k in enumerate(p)) + sum(steps[a, b] for a, b in zip(p, p[1:]))) for p in paths]
        for path, weight in zip(paths, np.array(weights) / sum(weights)):
            for i, k in enumerate(path):
                likely[at + i, k] += weight
            for a, b in zip(path, path[1:]):
                pairs[a, b] += weight
        at += n
    got = language.forward_backward(scores, counts, steps)
    assert np.allclose(got[0], likely) and np.allclose(got[1], pairs)


def test_held_out_and_odd_texts(spark, labelled):
    docs = documents(spark, [t for _, t in labelled]).drop("lang")
    docs = docs.join(spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(labelled)], "doc_id long, lang string"), "doc_id")
    model = language.fit_on(with_clashes(docs.where("doc_id % 5 > 0"), "sample"))
    held_out = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs.where("doc_id % 5 = 0"), model).collect()}
    right = sum(labelled[i][0] == found for i, found in held_out.items())
    assert len(held_out) == 36 and right >= 34
    odd = {r["doc_id"]: r for r in language.identify(documents(spark, [*ODD_TEXTS, "12 … 3"]), model).collect()}
    assert all(0 <= r["score"] <= 1 for r in odd.values()) and len(odd) == len(ODD_TEXTS) + 1
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, len(ODD_TEXTS))] == ["und"] * 4


def test_switches_are_found_word_by_word(labelled):
    rng = random.Random(8)
    model = language.fit([t.encode() for _, t in labelled], [lang for lang, _ in labelled])
    text = f"{text_in(rng, 'aa', 20)} {text_in(rng, 'cc', 20)}".encode()
    words = language.features([text])
    likely, _ = language.forward_backward(language.word_scores(words, model.weights), words.counts, model.transitions)
    assert (likely.argmax(axis=1) == [0] * 20 + [2] * 20).mean() > 0.9


def test_without_labels_nothing_is_known(spark):
    docs = documents(spark, ["some words"])
    assert language.identify(docs, language.fit_on(docs)).collect() == [(0, "und", 0.0)]
