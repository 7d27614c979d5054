"""Near-duplicate documents by probability min-hashing.

Two texts are near duplicates when they share at least 0.8 of their different
runs of five words. The steps:

1. Texts with the same words in the same order are one text from here on.
2. Every different five-word run of a text arrives at random times, each time
   at a random register; a register keeps whose arrival was first. All runs
   weigh the same, however often a text repeats them, as they do in the
   similarity. Runs whose next arrival is later than all registers' first ones
   are done early.
3. Registers are joined in bands. Texts that agree in a band are candidates.
4. All candidates of a band are compared exactly, in cells of bounded size.
5. Linked texts form classes, named for their smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import MIX, PRIME, mixed, word_hashes
from tidewater.llm.tables import documents, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Eight bands of two registers miss a pair of similarity 0.8 in one of 3,500 cases, and closer pairs far more rarely.
BANDS, BAND_REGISTERS = 8, 2
REGISTERS = BANDS * BAND_REGISTERS
#: Texts of one band that a cell compares at most come from two chunks of this many.
CHUNK_TEXTS = 500
BATCH_BYTES = 2_000_000


def shingles(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different five-word runs of each text: the text's number, a 64-bit hash, and how often it stands there."""
    of_text, words = word_hashes(texts)
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for n in range(SHINGLE_WORDS):
        runs = runs * PRIME + words[n:n + len(runs)]
    whole = of_text[:len(runs)] == of_text[SHINGLE_WORDS - 1:]
    runs, of_text = mixed(runs[whole]), of_text[:len(whole)][whole]
    order = np.lexsort((runs, of_text))
    runs, of_text = runs[order], of_text[order]
    new = np.flatnonzero((np.diff(runs, prepend=runs[:1] + np.uint64(1)) != 0) | (np.diff(of_text, prepend=-1) != 0))
    return of_text[new], runs[new], np.diff(new, append=len(runs))


def registers(of_text: np.ndarray, runs: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """The run that arrives first at each register, one line per text; 0 for a text without runs."""
    times = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, np.uint64)
    clock, turn = np.zeros(len(runs)), 0
    while len(runs):
        turn += 1
        drawn = mixed(runs + np.uint64(turn * int(MIX) % 2**64))
        clock = clock - np.log1p(-(drawn >> np.uint64(11)).astype(np.float64) * 2.0**-53) / weights
        at = of_text * REGISTERS + (mixed(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, at, clock)
        first = times[at] == clock
        winner[at[first]] = runs[first]
        open_ = clock < times.reshape(n_texts, REGISTERS).max(axis=1)[of_text]
        of_text, runs, weights, clock = of_text[open_], runs[open_], weights[open_], clock[open_]
    return winner.reshape(n_texts, REGISTERS)


def band_keys(texts: Sequence[bytes]) -> list[list[int]]:
    """The bands of each text as 64-bit keys; none for a text of fewer than five words."""
    of_text, runs, _ = shingles(texts)
    found = registers(of_text, runs, np.ones(len(runs)), len(texts)).reshape(len(texts), BANDS, BAND_REGISTERS)
    keys = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for n in range(BAND_REGISTERS):
        keys = mixed(keys * MIX + found[:, :, n])
    long_enough = np.bincount(of_text, minlength=len(texts)) > 0
    return [k if n else [] for k, n in zip(keys.astype(np.int64).tolist(), long_enough)]


def similar_groups(texts: Sequence[bytes]) -> np.ndarray:
    """For each text, the first one of its group: texts linked by a similarity of 0.8 or more."""
    of_text, runs, _ = shingles(texts)
    sizes = np.bincount(of_text, minlength=len(texts))
    _, column, spread = np.unique(runs, return_inverse=True, return_counts=True)
    shared = spread[column] > 1
    column, of_text = np.unique(column[shared], return_inverse=True)[1], of_text[shared]
    order = np.argsort(column, kind="stable")
    column, of_text = column[order], of_text[order]
    both = np.zeros((len(texts), len(texts)), np.float32)
    width = 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        there = np.zeros((len(texts), width), np.float32)
        there[of_text[part], column[part] - start] = 1
        both += there @ there.T
    either = sizes[:, None] + sizes[None, :] - both
    linked = (both >= SIMILARITY * either - 1e-3) & (either > 0)
    np.fill_diagonal(linked, True)
    group = np.arange(len(texts))
    while True:
        lower = np.where(linked, group, len(texts)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _signatures(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
            parts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=-1))
            for start, end in zip(parts, [*parts[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                texts = [t or b"" for t in part.column(1).to_pylist()]
                same = [xxhash.xxh3_128_digest(words) if (words := b" ".join(t.split())) else None for t in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(same, pa.binary()), pa.array(band_keys(texts), pa.list_(pa.int64()))],
                                                 names=["doc_id", "content", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, content binary, bands array<long>")


def _links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``node, root`` between texts of 0.8 similarity, enough to connect all that are linked."""
    members = texts.select("node", F.explode("bands").alias("band"))
    bands = members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1")
    bands = bands.groupBy("n", "who").agg(F.min("band").alias("band"))  # bands with the same members need one comparison
    chunks = F.ceil(F.col("n") / CHUNK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit("chunk")), chunks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.xxhash64("band", F.least(own, other), F.greatest(own, other)))
    placed = saved(members.join(bands, "band").groupBy("node").agg(F.flatten(F.collect_list(cells)).alias("cells")), "candidates")

    def compare(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        order = np.argsort(nodes, kind="stable")
        text = cell["text"].to_pylist()
        group = similar_groups([text[i] for i in order])
        other = group != np.arange(len(group))
        return pa.table({"node": nodes[order][other], "root": nodes[order][group[other]]})

    one_each = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary"))
    # Candidates grow with the corpus: join by shuffle at any size.
    return (one_each.join(placed.hint("merge"), "node").withColumn("cell", F.explode("cells")).select("cell", "node", "text")
            .groupBy("cell").applyInArrow(compare, "node long, root long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with: ``node, root``, for all but the smallest itself.

    Links ``node, root`` are turned towards smaller nodes, first from the
    larger neighbours of each node, then from the smaller ones, until they
    don't change. Few rounds are needed, also for long chains.
    """
    def turned(both: DataFrame, larger: bool) -> DataFrame:
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        if larger:
            return (both.where("root > node").join(lowest, "node")
                    .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        return (both.join(lowest, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                                                   F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link"))
                .select("link.*").where("node > root").distinct())

    links = saved(links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where("node > root").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        links = saved(turned(turned(both, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return links
        state = now


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` with its ``class_id``, the smallest ``doc_id`` of its class.

    Reads ``doc_id`` and ``text``; ids name one text each. Texts of fewer
    than five words are in a class with their exact copies. A document
    without a word is a class of its own, and one without an id has none.
    """
    signed = saved(_signatures(docs), "signatures")
    texts = saved(signed.where("content is not null and doc_id is not null").groupBy("content")
                  .agg(F.min(F.struct(F.col("doc_id").alias("node"), "bands")).alias("text")).select("content", "text.*"), "texts")
    classes = connected(_links(docs, texts))
    return (signed.select("doc_id", "content").join(texts.select("content", "node"), "content", "left").join(classes, "node", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id")).alias("class_id")))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of ``docs``, with all columns: the one with the smallest ``doc_id``.

    Of repeated rows with that id, one stays. Rows without an id all stay.
    """
    first = duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("first")).distinct()
    kept = docs.where("doc_id is not null").join(first, docs["doc_id"] == first["first"], "left_semi")
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return duplicate_classes(documents(spark, data_dir))
