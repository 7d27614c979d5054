from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.rows import documents, some_texts, with_clashes
from tidewater.llm import sharding

NAMES = [f"s{i}" for i in range(20)]


def test_shares_are_equal_within_one_slot():
    counts = Counter(sharding.fill_table(NAMES, 2003))
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 20


def test_few_keys_move_when_a_shard_goes():
    before, after = sharding.fill_table(NAMES, 10_007), sharding.fill_table(NAMES[:-1], 10_007)
    moved = sum(a != b for a, b in zip(before, after) if b != 19 and a != 19)
    assert moved < 0.1 * 10_007


def test_wrong_parameters():
    for names, size in (([], 7), (["a", "a"], 7), (["a"], 8), (list("abcd"), 3)):
        with pytest.raises(ValueError):
            sharding.fill_table(names, size)


def test_every_row_is_placed(spark):
    docs = with_clashes(documents(spark, some_texts(300)), "slot", "shard")
    docs = docs.union(docs.limit(5)).union(docs.selectExpr("cast(null as long) doc_id", *docs.columns[1:]).limit(1))
    rows = sharding.place(docs, ["doc_id"], NAMES, 2003).collect()
    assert len(rows) == docs.count()
    assert len({(r["doc_id"], r["shard"]) for r in rows}) == len({r["doc_id"] for r in rows})
    table = sharding.fill_table(NAMES, 2003)
    assert all(r["shard"] == NAMES[table[r["slot"]]] for r in rows)
    assert sharding.place(docs.limit(0), ["doc_id"]).count() == 0


def test_whole_rows_reach_their_shards(spark, tmp_path):
    docs = documents(spark, some_texts(100))
    docs = docs.union(docs.limit(5))
    sharding.write_shards(docs, ["doc_id"], str(tmp_path / "shards"), NAMES, 2003)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.columns == [*docs.columns, "shard"]
    assert Counter(map(tuple, written.drop("shard").collect())) == Counter(map(tuple, docs.collect()))
    shard_of = {(r["doc_id"], r["shard"]) for r in sharding.place(docs, ["doc_id"], NAMES, 2003).collect()}
    assert {(r["doc_id"], r["shard"]) for r in written.collect()} == shard_of
