"""Scoring documents with an n-gram language model, by stupid backoff.

Each document is scored under the words and word pairs of all other documents,
so that no text vouches for itself. A word's score is the share of its pair
among the pairs with the word before it, where another document has that pair,
else a fixed part of the word's own share. The steps:

1. Documents are dealt to blocks of about two million words. The different
   n-grams of a block are exploded into slices, by hash, with their counts.
2. Each slice of the count table adds up its n-grams over all blocks.
3. The sums are joined to the n-grams of the blocks that have them, and the
   scores of a document's words are summed.

All n-grams count, however rare. A frequent one is a single entry per block,
so blocks and slices keep their size whatever the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.expressions import WORD
from tidewater.llm.hashing import PRIME, mixed, word_hashes
from tidewater.llm.tables import documents

BACKOFF = 0.4
#: Words of a block of documents, and of a slice of the count table.
GROUP_WORDS = 2_000_000


def ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its text's number, its hash, and whether it is the text's first; then the hashes of all pairs."""
    of_text, words = word_hashes([t or b"" for t in texts.to_pylist()])
    first = np.diff(of_text, prepend=-1) != 0
    pairs = mixed(np.roll(words, 1) * PRIME + words)[~first]
    return of_text, first, np.concatenate([words, pairs])


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def count_ngrams(blocks: DataFrame, slices: int) -> DataFrame:
    """How often all blocks together have the n-grams of each: ``block, slice, sums``.

    A block's ``sums``, slice after slice, stand in the order of its different hashes.
    """
    def explode(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        grams, counts = np.unique(ngrams(block["text"])[2], return_counts=True)
        part = ((grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
        ends = np.flatnonzero(np.diff(part, append=slices))
        return pa.table({"block": pa.array([key[0].as_py()] * len(ends), pa.int64()), "slice": part[ends],
                         "grams": _lists(grams.view(np.int64), ends + 1), "counts": _lists(counts.astype(np.int32), ends + 1)})

    def add_up(part: pa.Table) -> pa.Table:
        _, gram = np.unique(_flat(part["grams"]), return_inverse=True)
        sums = np.bincount(gram, _flat(part["counts"])).astype(np.int64)[gram]
        ends = np.cumsum(part["grams"].combine_chunks().value_lengths().to_numpy())
        return pa.table({"block": part["block"], "slice": part["slice"], "sums": _lists(sums, ends)})

    return (blocks.groupBy("block").applyInArrow(explode, "block long, slice long, grams array<long>, counts array<int>")
            .groupBy("slice").applyInArrow(add_up, "block long, slice long, sums array<long>"))


def _elsewhere(of_text: np.ndarray, grams: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Of every n-gram's sum, what other texts than its own add to it."""
    _, same, own = np.unique(mixed(grams + of_text.astype(np.uint64) * PRIME), return_inverse=True, return_counts=True)
    return sums - own[same]


def score(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``doc_id, n_words, score`` of every row: the mean decimal logarithm of its words' scores.

    Reads ``doc_id`` and ``text``. A word that no other document has counts as
    if one had it once. A text without words, or null, has a null score.
    Repeated rows are documents of their own. ``docs`` must give the same rows
    in the same order when read again, as files do.
    """
    total = docs.agg(F.sum(F.regexp_count("text", F.lit(WORD)).cast("long"))).first()[0] or 0
    groups = total // group_words + 1
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long")
    blocks = docs.select(block.alias("block"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def score_block(texts: pa.Table, counted: pa.Table) -> pa.Table:
        of_text, first, grams = ngrams(texts["text"])
        sums = _flat(counted.sort_by("slice")["sums"])[np.unique(grams, return_inverse=True)[1]]
        n_words = np.bincount(of_text, minlength=len(texts))
        word = _elsewhere(of_text, grams[:len(first)], sums[:len(first)])
        pair = _elsewhere(of_text[~first], grams[len(first):], sums[len(first):])
        chance = np.maximum(word, 1) / np.maximum(total - n_words, 1)[of_text]
        before = np.roll(word, 1)[~first]
        chance[~first] = np.where(pair > 0, pair / np.maximum(before, 1), BACKOFF * chance[~first])
        scores = np.bincount(of_text, np.log10(chance), len(texts)) / np.maximum(n_words, 1)
        return pa.table({"doc_id": texts["doc_id"], "n_words": n_words, "score": pa.array(scores, mask=n_words == 0)})

    return (blocks.groupBy("block").cogroup(count_ngrams(blocks, groups).groupBy("block"))
            .applyInArrow(score_block, "doc_id long, n_words long, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document under a model of all others."""
    return score(documents(spark, data_dir))
