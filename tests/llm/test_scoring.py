from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, some_texts, with_clashes
from tidewater.llm import scoring


@pytest.mark.parametrize("group_words", [scoring.GROUP_WORDS, 3_000])
def test_scores_equal_brute_force(spark, group_words):
    texts = some_texts()
    docs = with_clashes(documents(spark, texts), "row", "block", "slice", "n")
    docs = docs.union(docs.where("doc_id = 20"))
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    every = [*split, split[20]]
    single, pairs = Counter(w for t in every for w in t), Counter(p for t in every for p in zip(t, t[1:]))
    total = sum(single.values())
    rows = scoring.score(docs, group_words).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(len(texts)), 20])
    for r in rows:
        words, logs = split[r["doc_id"]], []
        own, own_pairs = Counter(words), Counter(zip(words, words[1:]))
        for i, w in enumerate(words):
            alone = max(single[w] - own[w], 1) / (total - len(words))
            pair = (words[i - 1], w)
            if i and pairs[pair] > own_pairs[pair]:
                logs.append(math.log10((pairs[pair] - own_pairs[pair]) / (single[pair[0]] - own[pair[0]])))
            else:
                logs.append(math.log10(0.4 * alone if i else alone))
        assert r["n_words"] == len(words)
        assert r["score"] == (pytest.approx(sum(logs) / len(logs)) if logs else None)


def test_texts_without_words(spark):
    rows = scoring.score(documents(spark, [None, "", " \n"])).collect()
    assert [(r["n_words"], r["score"]) for r in rows] == [(0, None)] * 3


def test_one_document_alone(spark):
    row, = scoring.score(documents(spark, ["a b"])).collect()
    assert row["score"] == pytest.approx(math.log10(0.4) / 2)


def test_empty_table(spark):
    assert scoring.score(documents(spark, ["x"]).limit(0)).count() == 0
