from __future__ import annotations

import math
import random

import pytest

from tests.llm.rows import with_clashes
from tidewater.llm import search

SCHEMA = "vec_id long, embedding array<float>"


def expected(queries, candidates, k):
    def scaled(v):
        return None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(256 * x) for x in v]

    sides = [[(i, scaled(v)) for i, v in side if i is not None and scaled(v) is not None] for side in (queries, candidates)]
    out = []
    for q, a in dict(reversed(sides[0])).items():
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sides[1] if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def found(spark, queries, candidates, k=5):
    sides = [with_clashes(spark.createDataFrame(side, SCHEMA), "score", "rank", "lane") for side in (queries, candidates)]
    return sorted(map(tuple, search.exact_top_k(*sides, k).collect()))


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(1)
    rows = [(i, [round(rng.gauss(0, 0.3), 1) * 0.5 for _ in range(40)]) for i in range(300)]
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")]), (903, [float("inf")] * 40), (904, []), (905, [0.5] * 3), (None, [1.0] * 40)]
    return rows + odd + rows[5:8]  # ties, and repeated rows


def test_equals_brute_force(spark, vectors):
    queries = [v for v in vectors[:307] if v[0] is not None and v[0] % 50 == 0]
    assert found(spark, queries, vectors) == expected(queries, vectors, 5)


def test_cells_of_few_rows_give_the_same(spark, vectors, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_ROWS", 40)
    monkeypatch.setattr(search, "QUERY_ROWS", 3)
    queries = [v for v in vectors[:300] if v[0] % 20 == 0]
    assert found(spark, queries, vectors, 3) == expected(queries, vectors, 3)


def test_values_beyond_exact_doubles(spark):
    rows = [(i, [1e6 + i, 3e5, float(i)]) for i in range(12)]
    assert found(spark, rows[:2], rows) == expected(rows[:2], rows, 5)


def test_empty_and_fewer_than_k(spark):
    assert found(spark, [], []) == []
    assert found(spark, [(1, [1.0])], [(1, [1.0]), (2, [0.5])]) == [(1, 1, 2, 256 * 128)]
