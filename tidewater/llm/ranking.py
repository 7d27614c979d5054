"""Ranked lexical search with the roles reversed: documents stream past an index of the items.

The items to find documents for are few, and the documents many. So the items'
terms go into an inverted index that every task holds, and each document's term
counts pass through it once:

1. Every document is counted: its terms, and how often it has those of the index.
2. The corpus statistics give each term its weight.
3. The counts pass through the index. A task keeps the best documents of each
   item in a heap of bounded size, and the heaps of all tasks are merged.

An index has a bounded number of entries. More items are answered in several
passes, block by block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.hashing import parts, word_hashes
from tidewater.llm.tables import documents, saved
from tidewater.sources.tables import landed_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_TERM = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
BETWEEN_TERMS = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: Entries of an index: pairs of an item and one of its terms. Bounds what is broadcast, at 16 bytes each.
INDEX_ENTRIES = 1_000_000
BATCH_BYTES = 1_000_000
#: Scores that a task holds at once.
BATCH_SCORES = 2_000_000


class Index:
    """Which items have a term: terms are numbered in the order of their hashes."""

    def __init__(self, items: np.ndarray, terms: list[str]):
        hashes = np.concatenate([np.zeros(0, np.uint64), word_hashes([t.encode() for t in terms], IN_TERM)[1]])
        self.items, item = np.unique(items, return_inverse=True)
        self.terms, term = np.unique(hashes, return_inverse=True)
        order = np.argsort(term, kind="stable")
        self.item = item[order]
        self.ends = np.cumsum(np.bincount(term, minlength=len(self.terms)))

    def counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of terms; then per text and indexed term in it: text, term and count."""
        sizes, keys = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
        for numbers, group in parts(texts, BATCH_BYTES, BETWEEN_TERMS):
            of_part, words = word_hashes([t.lower() for t in group], IN_TERM)
            of_text = np.array(numbers)[of_part]
            np.add.at(sizes, of_text, 1)
            term = np.searchsorted(self.terms, words)
            there = self.terms[np.minimum(term, len(self.terms) - 1)] == words
            keys.append(of_text[there] * len(self.terms) + term[there])
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        return sizes, key // len(self.terms), key % len(self.terms), count

    def scores(self, n_docs: int, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """One line per document and one column per item: the sum of the values of the item's terms."""
        sizes = np.diff(self.ends, prepend=0)[term]
        first = np.cumsum(sizes) - sizes
        entry = np.arange(sizes.sum()) + np.repeat(self.ends[term] - sizes - first, sizes)
        out = np.zeros(n_docs * len(self.items), np.int64)
        np.add.at(out, np.repeat(doc, sizes) * len(self.items) + self.item[entry], np.repeat(value, sizes))
        return out.reshape(n_docs, len(self.items))


class Heaps:
    """The ``k`` best documents of every item, ties to the smaller id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        if len(docs) > self.k:
            self.least = np.maximum(self.least, np.partition(scores, len(docs) - self.k, axis=0)[len(docs) - self.k])
        row, item = np.nonzero(scores >= self.least)
        item, doc, score = np.append(self.item, item), np.append(self.doc, docs[row]), np.append(self.score, scores[row, item])
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        best = place < self.k
        self.item, self.doc, self.score = item[best], doc[best], score[best]
        last = place == self.k - 1
        self.least[item[last]] = np.maximum(self.least[item[last]], score[last])


def _best_of_block(entries: pa.Table, docs: DataFrame, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    index = Index(entries["item_id"].to_numpy(), entries["term"].to_pylist())
    shared = context.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, doc, term, times = shared.value.counts([t.as_py() or b"" for t in batch.column(1)])
            ends = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                                              pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["doc_id", "n", "terms", "times"])

    counted = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                    .mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>"), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(index.terms), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    weights = context.broadcast(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps, rows = Heaps(len(index.items), k), max(1, BATCH_SCORES // len(index.items))
        for whole in batches:
            for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                length = np.array([100 - 90 + 90 * n * n_docs // n_terms for n in batch.column(1).to_pylist()], np.int64)
                doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
                term, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
                value = weights.value[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
                heaps.add(batch.column(0).to_numpy(), index.scores(batch.num_rows, doc, term, value))
        yield pa.RecordBatch.from_arrays([pa.array(index.items[heaps.item]), pa.array(heaps.doc), pa.array(heaps.score)], names=["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    Reads ``item_id, text`` of the items and ``doc_id, text`` of the documents.
    Terms are runs of letters and digits, the letters A to Z in lower case. A
    document scores for every term that it shares with the item: more for rare
    terms, for repeated ones and in a short document. Only documents that share
    a term are returned, equal scores by ascending ``doc_id``.

    Rows of one ``item_id`` are one item with all their terms. Items without an
    id or a term have no documents. Null texts have no terms, and documents
    without an id count in the statistics only. Repeated documents are ranked each.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = saved(items.where("item_id is not null").select(F.col("item_id").cast("long"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct(), "item-terms")
    blocks = -(-terms.count() // INDEX_ENTRIES)
    indexed = (terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow() for block in range(blocks))
    found = [_best_of_block(entries, docs, k) for entries in indexed if len(entries)]
    if not found:
        return terms.select("item_id", F.lit(0).alias("rank"), F.col("item_id").alias("doc_id"), F.col("item_id").alias("score")).where("false")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(landed_table(spark, data_dir, "benchmark"), documents(spark, data_dir))
