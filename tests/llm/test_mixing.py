from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, sentence, some_texts, with_clashes
from tidewater.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes: dict) -> dict:
    """Share by weight, cap at three times the size, reshare the excess, until nothing is over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


@pytest.fixture(scope="module")
def docs(spark):
    df = documents(spark, some_texts(400), ["big"] * 8 + ["a", "tiny", "", None, "é"])
    return with_clashes(df.union(df.limit(20)), "row", "block", "taken", "target")


def test_targets_and_words_taken(docs):
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    want, taken = targets(sizes), defaultdict(int)
    rows = mixing.words_taken(docs, 16).collect()
    assert len(rows) == docs.count()
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
    for s, target in want.items():
        assert taken[s] == pytest.approx(target, abs=33)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.words_taken(docs, 16).collect()))


def test_mixed_rows_hold_the_words_taken(docs):
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    mixed = mixing.mixed_documents(docs, 16)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
        rest = iter(WORD.findall(whole[r["doc_id"]]))
        assert all(w in rest for w in WORD.findall(r["text"]))  # in their order
    taken = defaultdict(int)
    for r in mixing.words_taken(docs, 16).collect():
        taken[r["doc_id"]] += r["taken"]
    assert sum(words.values()) == sum(taken.values())


def test_small_sources_come_near_their_targets(spark):
    sizes = {"a": 12_000, "b": 300, "c": 300, "d": 129, "e": 40_000}
    docs = documents(spark, [f"w{i} " * 3 for i in range(sum(sizes.values()) // 3)], [s for s, n in sizes.items() for _ in range(n // 3)])
    taken = {r["source"]: r["n"] for r in mixing.mixed_documents(docs, 1024).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n")).collect()}
    for source, target in targets(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.05)


def test_permutation_is_one(spark):
    for size in (1, 2, 7, 1000):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(5))).collect()
        assert sorted(r[0] for r in got) == list(range(size))
    assert [r[0] for r in got] != list(range(size))


def test_empty_tables(spark):
    for rows in ([], [(1, None, None, None, None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert [tuple(r) for r in mixing.words_taken(df).collect()] == [(1, 0, 0, 0.0, 0)] * len(rows)
        assert mixing.mixed_documents(df).count() == 0


def test_each_shard_holds_the_sources_by_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 20_000)
    rng = random.Random(8)
    docs = documents(spark, [sentence(rng, 100) for _ in range(1200)], sources=("a", "b", "c"))
    words = F.sum(F.size(F.split("doc.text", " "))).alias("words")
    rows = mixing.mix_by_shard(docs).groupBy("shard", "doc.source").agg(words).collect()
    shares = {(r["shard"], r["source"]): r["words"] for r in rows}
    assert {shard for shard, _ in shares} == set(range(6))
    for shard in range(6):
        total = sum(shares[shard, source] for source in "abc")
        assert abs(total / 20_000 - 1) < 0.3
        assert all(abs(shares[shard, source] / total - weight / 6) < 0.08 for source, weight in zip("abc", (1, 2, 3)))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == mixing.mix_by_shard(docs).count()
