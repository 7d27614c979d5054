"""Exact top-k search by inner product, pruned dimension block by block.

Queries and candidates are dealt to a grid of cells of bounded size, and each
cell finds its best candidates per query. Within a cell, vectors stand in
vertical layout (one row per dimension). Products are summed over one block
of dimensions at a time. What the remaining dimensions can still add is at
most the product of the two remaining norms, so candidates that can't reach
the k-th best score any more are dropped before the next block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import landed_table

#: Rows of a cell: bounds what one task holds, whatever the size of the tables.
CANDIDATE_ROWS = 8192
QUERY_ROWS = 4096
#: Dimensions summed between two prunings.
DIMENSIONS = 16
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**52

RESULT = "query_id long, vec_id long, score long"


def scaled_vectors(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and their vectors as ``floor(256 * x)``, one column each.

    Rows without an id, null vectors and vectors with a null or non-finite
    component are left out. A shorter vector counts as padded with zeros.
    """
    keep_ids, rows = [], []
    for i, v in zip(ids.chunks, vectors.chunks):
        lengths = np.nan_to_num(v.value_lengths().to_numpy(zero_copy_only=False), nan=0).astype(np.int64)
        flat = v.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row = np.repeat(np.arange(len(v)), lengths)
        good = np.asarray(v.is_valid()) & np.asarray(i.is_valid())
        good[row[~np.isfinite(flat)]] = False
        dense = np.zeros((len(v), int(lengths.max(initial=0))))
        dense[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
        rows.append(np.floor(256 * dense[good]))
        keep_ids.append(i.filter(pa.array(good)).to_numpy(zero_copy_only=False).astype(np.int64))
    width = max((r.shape[1] for r in rows), default=0)
    out = np.zeros((width, sum(map(len, rows))))
    at = 0
    for r in rows:
        out[: r.shape[1], at:at + len(r)] = r.T
        at += len(r)
    found = np.concatenate([np.zeros(0, np.int64), *keep_ids])
    order = np.argsort(found, kind="stable")
    return found[order], np.ascontiguousarray(out[:, order])


def best_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray,
                k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, the ids and scores of its ``k`` best candidates, ties to the smaller id."""
    width = min(len(queries), len(columns))
    queries, columns = queries[:width], columns[:width]
    if width * np.abs(queries).max(initial=0) * np.abs(columns).max(initial=0) >= EXACT:
        yield from _scores_of_huge_values(query_ids, queries, ids, columns, k)
        return
    order = np.argsort(-np.square(columns).sum(axis=1), kind="stable")  # heavy dimensions first
    queries, columns = queries[order], np.ascontiguousarray(columns[order])
    starts = range(0, width, DIMENSIONS)
    rest_of_columns = [np.sqrt(np.square(columns[s + DIMENSIONS:]).sum(axis=0)) for s in starts]
    rest_of_queries = [np.sqrt(np.square(queries[s + DIMENSIONS:]).sum(axis=0)) for s in starts]
    for q, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        sums = np.zeros(len(alive))
        for b, s in enumerate(starts):
            block = columns[s:s + DIMENSIONS]
            sums = sums + queries[s:s + DIMENSIONS, q] @ (block if len(alive) == len(ids) else block[:, alive])
            if len(alive) > k:
                slack = rest_of_queries[b][q] * rest_of_columns[b][alive] * (1 + 1e-9)
                least = np.partition(sums - slack, len(alive) - k)[len(alive) - k]
                keep = sums + slack >= least
                alive, sums = alive[keep], sums[keep]
        top = np.lexsort((ids[alive], -sums))[:k]
        yield int(query_id), ids[alive[top]], sums[top].astype(np.int64)


def _scores_of_huge_values(query_ids, queries, ids, columns, k):
    """The same in whole numbers of any size; scores stop at the ends of a 64-bit integer."""
    columns = np.vectorize(int, otypes=[object])(columns) if columns.size else columns.astype(object)
    for q, query_id in enumerate(query_ids):
        other = np.flatnonzero(ids != query_id)
        scores = [max(-2**63, min(2**63 - 1, sum(int(x) * y for x, y in zip(queries[:, q], columns[:, c])))) for c in other]
        top = sorted(range(len(other)), key=lambda i: (-scores[i], ids[other[i]]))[:k]
        yield int(query_id), ids[other[top]], np.array([scores[i] for i in top], np.int64)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best candidates: ``query_id, rank, vec_id, score``.

    Both sides have ``vec_id`` and ``embedding``; other columns are ignored.
    Scores are inner products of ``floor(256 * x)``. Rows with a query's own
    id are no candidates for it. A query id that stands in several rows is
    answered once, for one of them; repeated candidate rows each count. With
    fewer than ``k`` candidates, all are returned.
    """
    queries = queries.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").dropDuplicates(["vec_id"])
    candidates = candidates.select("vec_id", "embedding")
    stripes = max(1, math.ceil(queries.count() / QUERY_ROWS))
    lanes = max(1, math.ceil(candidates.count() / CANDIDATE_ROWS))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(best_scores(*scaled_vectors(left["vec_id"], left["embedding"]),
                                 *scaled_vectors(right["vec_id"], right["embedding"]), k))
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(i for _, i, _ in found)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(s for _, _, s in found)])),
        })

    cells = (dealt(queries, "stripe", stripes, "lane", lanes).groupBy("stripe", "lane")
             .cogroup(dealt(candidates, "lane", lanes, "stripe", stripes).groupBy("stripe", "lane"))
             .applyInArrow(search, RESULT))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (cells.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = landed_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings.where("vec_id % 50 = 0"), embeddings, k=5)
