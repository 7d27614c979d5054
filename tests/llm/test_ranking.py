from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, sentence, some_texts, with_clashes
from tidewater.llm import ranking


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(items, texts, k):
    split = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(map(bool, split)), sum(map(Counter.total, split))
    holding = Counter(w for t in split for w in t)
    out = []
    for item in sorted({i for i, _ in items if i is not None}):
        wanted = {w for i, t in items if i == item for w in terms(t)}
        scores = []
        for doc, count in enumerate(split):
            m = 10 + 90 * count.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 8 * m)) for w in wanted if w in count)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k])]
    return out


def found(spark, items, texts, k=10):
    items = with_clashes(spark.createDataFrame(items, "item_id long, text string"), "term", "score", "doc_id")
    docs = with_clashes(documents(spark, texts), "item_id", "n", "terms", "rank")
    return sorted(map(tuple, ranking.best_documents(items, docs, k).collect()))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [*some_texts(80), "W1 w2-W3_é É漢字!w4", *[sentence(rng, 20)] * 14]  # ties


ITEMS = [(1, "w1 w2, w3 W3"), (2, "é 漢字"), (3, None), (4, "???"), (5, "word nothing"), (None, "w1"), (7, "w5"), (7, "w6 w7"), (8, "line a b one " + " ".join(f"w{i}" for i in range(60)))]


def test_equals_brute_force(spark, texts):
    assert found(spark, ITEMS, texts) == expected(ITEMS, texts, 10)


def test_small_batches_and_blocks_of_items_give_the_same(spark, texts, monkeypatch):
    for name, value in {"INDEX_ENTRIES": 20, "BATCH_BYTES": 300, "BATCH_SCORES": 12}.items():
        monkeypatch.setattr(ranking, name, value)
    assert found(spark, ITEMS, texts, 3) == expected(ITEMS, texts, 3)


def test_empty_tables(spark):
    assert found(spark, [], ["a"]) == []
    assert found(spark, [(1, None)], ["a"]) == []
    assert ranking.best_documents(spark.createDataFrame([(1, "a")], "item_id long, text string"), documents(spark, ["a"]).limit(0)).count() == 0
    assert found(spark, [(1, "a")], [None, ""]) == []


def test_query_reads_both_tables(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = ranking.documents_for_benchmark(spark, str(tmp_path))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(ITEMS, texts, 10)
