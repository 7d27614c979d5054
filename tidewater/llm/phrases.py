"""Mining collocations: phrases whose words stand together more often than apart.

Counts of phrases come from the suffixes of the corpus, each cut after three
words. The suffixes are partitioned vertically, by the words they start with, so
that each part is a subtree that fits into a task's memory:

1. All words are counted. Suffixes are dealt to groups by their first word. A
   word that would take more than its share of a group is extended by the next
   one, and a pair of such words by a third.
2. Each task sorts the suffixes of its texts and sends every different one once,
   with its count, to its group.
3. A group sorts what it got into a subtree. A phrase stands as often as the
   leaves below it say.

Phrases never cross punctuation, a line break or the end of a text. Languages
are counted apart: a word is another word in another language.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.hashing import PRIME, located_words, mixed, parts
from tidewater.llm.tables import documents, saved

BREAKS = b".,;:!?\n\v\f\r"
IN_WORD = np.array([c not in b" \t" + BREAKS for c in range(256)])
IS_BREAK = np.array([c in BREAKS for c in range(256)])
BREAK = re.compile(b"[" + BREAKS + b"]")
LEAST_COUNT = 10
#: A phrase goes when a longer one has this part of its occurrences.
COVERED_PERCENT = 50
#: Suffixes of a group, and bytes of text whose suffixes a task sorts at once.
GROUP_SUFFIXES = 1_000_000
BATCH_BYTES = 4_000_000


def _language_key(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in groups: their languages and letters, and for each word its text, start, length and key."""
    def rows(langs: list[str]) -> Iterator[bytes]:
        for batch in batches:
            for lang, text in zip(*batch.columns):
                langs.append(lang.as_py())
                yield text.as_py().lower()

    langs: list[str] = []
    for numbers, group in parts(rows(langs), BATCH_BYTES, BREAK):
        letters = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
        starts, lengths, words = located_words(letters, IN_WORD)
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in group]))
        of_text = np.repeat(np.arange(len(group)), np.diff(ends, prepend=0))
        names = [langs[n] for n in numbers]
        keys = {lang: _language_key(lang) for lang in set(names)}
        yield names, letters, of_text, starts, lengths, mixed(words ^ np.array([keys[n] for n in names], np.uint64)[of_text])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for langs, letters, of_text, starts, lengths, keys in _words(batches):
        different, at, counts = np.unique(keys, return_index=True, return_counts=True)
        sizes = lengths[at]
        ends = np.cumsum(sizes)
        places = np.arange(sizes.sum()) + np.repeat(starts[at] - ends + sizes, sizes)
        offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_string(), len(at), [None, offsets, pa.py_buffer(letters[places])])
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()).take(pa.array(of_text[at])), pa.array(different.view(np.int64)), words.cast(pa.string()),
                                          pa.array(counts)], names=["lang", "key", "word", "n"])


def _following(keys: np.ndarray, piece: np.ndarray, distance: int) -> np.ndarray:
    """The word so many places on, 0 where the piece has ended."""
    out = np.zeros(len(keys), np.uint64)
    if len(keys) > distance:
        out[:-distance] = np.where(piece[:-distance] == piece[distance:], keys[distance:], np.uint64(0))
    return out


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _suffixes(texts: DataFrame, frequent: np.ndarray, groups: int) -> DataFrame:
    """The different suffixes of each task's texts by group: lists ``first, second, third, n``."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters, _, starts, _, keys in _words(batches):
            piece = np.cumsum(IS_BREAK[letters], dtype=np.int32)[starts]
            second = _following(keys, piece, 1)
            phrase = second != 0
            first, second, third = keys[phrase], second[phrase], _following(keys, piece, 2)[phrase]
            _, at, counts = np.unique(mixed(mixed(first * PRIME + second) * PRIME + third), return_index=True, return_counts=True)
            first, second, third = first[at], second[at], third[at]
            extended = np.isin(first, frequent.value)
            twice = extended & np.isin(second, frequent.value)
            prefix = mixed(first + np.where(extended, mixed(second), np.uint64(0)) + np.where(twice, mixed(third) * PRIME, np.uint64(0)))
            group = ((prefix >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((first, group))
            ends = np.flatnonzero(np.diff(group[order], append=groups)) + 1
            columns = [_lists(c[order].view(np.int64), ends) for c in (first, second, third)]
            yield pa.RecordBatch.from_arrays([pa.array(group[order][ends - 1]), *columns, _lists(counts[order].astype(np.int32), ends)],
                                             names=["group", "first", "second", "third", "n"])

    return texts.mapInArrow(run, "group long, first array<long>, second array<long>, third array<long>, n array<int>")


def count_phrases(texts: DataFrame, frequent: np.ndarray, groups: int, least: int) -> DataFrame:
    """How often each phrase stands in the texts: word keys ``first, second, third`` and ``n``.

    ``third`` is 0 for a phrase of two words. Phrases rarer than ``least`` are
    left out, but a pair of ``frequent`` words comes in parts to be added up.
    """
    def subtree(table: pa.Table) -> pa.Table:
        first, second, third, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("first", "second", "third", "n"))
        order = np.lexsort((third, second, first))
        first, second, third, counts = first[order], second[order], third[order], counts[order].astype(np.int64)
        pair = np.ones(len(first), bool)
        pair[1:] = (np.diff(first) != 0) | (np.diff(second) != 0)
        pairs, leaves = np.flatnonzero(pair), np.flatnonzero(pair | (np.diff(third, prepend=0) != 0))
        in_pairs, in_leaves = np.add.reduceat(counts, pairs), np.add.reduceat(counts, leaves)
        in_part = np.isin(first[pairs].view(np.uint64), frequent) & np.isin(second[pairs].view(np.uint64), frequent)
        pairs, in_pairs = pairs[in_part | (in_pairs >= least)], in_pairs[in_part | (in_pairs >= least)]
        whole = (third[leaves] != 0) & (in_leaves >= least)
        leaves, in_leaves = leaves[whole], in_leaves[whole]
        both = np.concatenate([pairs, leaves])
        return pa.table({"first": first[both], "second": second[both], "third": np.concatenate([np.zeros(len(pairs), np.int64), third[leaves]]),
                         "n": np.concatenate([in_pairs, in_leaves])})

    nodes = _suffixes(texts, frequent, groups).groupBy("group").applyInArrow(subtree, "first long, second long, third long, n long")
    return nodes.groupBy("first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _cut(a: str, left: str, right: str, words: int) -> Column:
    """How well a phrase holds together at a cut after so many words, in whole numbers of any size."""
    exact = "cast({} as decimal(15, 0))".format
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact(a)} * {exact(a)}) div ({exact(left)} * {exact(right)})")
    return F.struct(score.alias("score"), F.lit(words).alias("words"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """Each language's ``most`` closest phrases of two or three words: ``lang, rank, phrase, a, l, r, n, score``.

    Reads ``lang`` and ``text``; a null language is ``und``, a null text empty.
    A phrase stands ``a`` times, at least ``least``. It is cut in two where its
    parts, which stand ``l`` and ``r`` times, hold together worst, and scores a
    million times ``a * a / (l * r)``. A phrase of which half the occurrences or
    more lie within one longer phrase is left out. Equal scores go by ``a``, then
    by the phrase's bytes. ``n`` is the number of words in the language. Letters
    A to Z count in lower case. Repeated rows count each.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = saved(texts.mapInArrow(_count_words, "lang string, key long, word string, n long")
                  .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = int(totals.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES + 1
    # At most four for each group, and far fewer in any language.
    frequent = np.array([r["key"] for r in words.where(F.col("n") > GROUP_SUFFIXES // 4).select("key").collect()], np.int64).view(np.uint64)
    counted = saved(count_phrases(texts, frequent, groups, least), "phrases")

    def word(name: str) -> DataFrame:
        return words.where(F.col("n") >= least).select("lang", F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    pairs = saved(counted.where("third = 0").drop("third").join(word("first"), "first").join(word("second").drop("lang"), "second"), "pairs")
    after = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("second_word").alias("third_word"),
                         F.col("second_n").alias("third_n"), F.col("n").alias("rest_n"))
    triples = saved(counted.where("third != 0").withColumnRenamed("n", "a").join(pairs, ["first", "second"]).join(after, ["second", "third"]), "triples")
    longer = (triples.select("a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"))
              .groupBy("pair.first", "pair.second").agg(F.max("a").alias("longer")))
    free = pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("n"), F.lit(True)))
    phrases = (free.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"), _cut("n", "first_n", "second_n", 1).alias("cut"))
               .union(triples.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word"), "a",
                                     F.least(_cut("a", "first_n", "rest_n", 1), _cut("a", "n", "third_n", 2)))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest phrases of every language in the documents."""
    return collocations(documents(spark, data_dir))
