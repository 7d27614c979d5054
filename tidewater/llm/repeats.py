"""Removing passages that stand more than once, by a depth-limited radix sort of suffixes.

Two places hold the same passage when their suffixes agree for the threshold
length, so suffixes are sorted by their first bytes up to that length and no
further. The sort goes digit by digit, the most significant one first, and only
suffixes that still share a digit with another one go on to the next:

1. The digit of a suffix is the hash of a run of bytes within its threshold
   length: the run of ``depth`` bytes with the smallest hash. Equal suffixes have
   equal digits, and so do most neighbours, which therefore travel as one row.
2. Rows whose digit is unique hold no repeated passage. Rows that agree with
   another one in all their bytes hold nothing else. Both are done.
3. The others are gone through again with a longer run. At the last pass the run
   has the threshold length: its groups are exactly the repeated passages.

Every shuffle is by digit or by text and adds up before it sends, so a passage
that stands in a third of all texts is one row per task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import MIX, mixed
from tidewater.llm.tables import documents, saved

LEAST_BYTES = 400
#: Lengths of the digits, as parts of the threshold length.
DEPTHS = (0.4, 0.9, 1)
#: Bytes that a task sorts at once. Longer texts are gone through piece by piece.
BATCH_BYTES = 1_000_000

RUNS = "content binary, start int, suffixes int, digit long, whole long, copies int, periodic boolean"


@functools.cache
def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def suffix_runs(pieces: list[bytes], depth: int, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring suffixes with the same digit, in runs.

    Returns each run's piece, its first suffix, the number of suffixes, their
    digit, a hash of all the run's bytes, and whether the digit stands in it
    several times, so that suffixes of the run may equal each other. Suffixes
    shorter than ``length`` are left out.
    """
    letters = np.frombuffer(b"".join(pieces), np.uint8)
    n, factor = len(letters), int(MIX)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    room = max(n + 1, 2 * BATCH_BYTES)
    up, down = _powers(factor, room), _powers(pow(factor, -1, 2**64), room)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * up[:n])])
    grams = mixed((sums[depth:] - sums[:-depth]) * down[:n - depth + 1])
    width = length - depth + 1
    digits = _smallest(grams, width)
    of_piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    inside = of_piece[:len(digits)] == of_piece[length - 1:]
    new = np.ones(len(digits) + 1, bool)
    new[1:-1] = (digits[1:] != digits[:-1]) | (of_piece[1:len(digits)] != of_piece[:len(digits) - 1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    starts, sizes = starts[:-1], np.diff(starts)
    starts, sizes = starts[inside[starts]], sizes[inside[starts]]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    whole = mixed((sums[starts + sizes + length - 1] - sums[starts]) * down[starts] + sizes.astype(np.uint64))
    spans = sizes + width - 1
    first = np.cumsum(spans) - spans
    at = np.arange(spans.sum()) + np.repeat(starts - first, spans)
    times = np.add.reduceat((grams[at] == np.repeat(digits[starts], spans)).astype(np.int32), first)
    piece = of_piece[starts]
    begin = np.cumsum([0, *map(len, pieces)])[piece]
    return piece, starts - begin, sizes, digits[starts].view(np.int64), whole.view(np.int64), times > 1


def _runs(texts: DataFrame, depth: int, length: int) -> DataFrame:
    """The runs of the suffixes that ``spans`` names in each text."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, bytes]]:
        for batch in batches:
            for content, text, spans in zip(*batch.columns):
                content, text = content.as_py(), text.as_py()
                for span in spans.as_py():
                    end = span["start"] + span["suffixes"]
                    for start in range(span["start"], end, BATCH_BYTES):
                        yield content, start, span["copies"], text[start:min(end, start + BATCH_BYTES) + length - 1]

    def sort(group: list[tuple[bytes, int, int, bytes]]) -> pa.RecordBatch:
        contents, begins, copies, parts = zip(*group)
        piece, start, sizes, digits, whole, periodic = suffix_runs(list(parts), depth, length)
        return pa.RecordBatch.from_arrays(
            [pa.array(contents, pa.binary()).take(pa.array(piece)), pa.array(np.array(begins)[piece] + start, pa.int32()), pa.array(sizes, pa.int32()),
             pa.array(digits, pa.int64()), pa.array(whole, pa.int64()), pa.array(np.array(copies)[piece], pa.int32()), pa.array(periodic.astype(bool))],
            names=["content", "start", "suffixes", "digit", "whole", "copies", "periodic"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for piece in pieces(batches):
            group.append(piece)
            size += len(piece[-1])
            if size >= BATCH_BYTES:
                yield sort(group)
                group, size = [], 0
        if group:
            yield sort(group)

    return texts.select("content", "text", "spans").mapInArrow(run, RUNS)


def repeated_suffixes(texts: DataFrame, length: int = LEAST_BYTES) -> DataFrame:
    """Where repeated passages start: ``content, start, suffixes``.

    ``texts`` has one row per document: ``text`` in bytes, and ``content``,
    which names texts that are equal. From each ``start`` on, as many places as
    ``suffixes`` says begin a string of ``length`` bytes that also begins elsewhere.
    """
    span = F.struct(F.lit(0).alias("start"), (F.octet_length("text") - (length - 1)).alias("suffixes"), F.lit(1).alias("copies"))
    texts = texts.where(F.octet_length("text") >= length)
    sorted_, found = texts.withColumn("spans", F.array(span)), []
    for depth in [max(1, round(part * length)) for part in DEPTHS]:
        runs = saved(_runs(sorted_, depth, length), "suffix-runs")
        digits = (runs.groupBy("digit").agg(F.sum("copies").alias("all"), F.min("whole").alias("low"), F.max("whole").alias("high"), F.max("periodic").alias("again"))
                  .where("all > 1 or again").select("digit", F.expr("low != high or all = 1").alias("open")))
        # Runs grow with the corpus: join by shuffle at any size.
        shared = saved(runs.join(digits.hint("merge"), "digit"), "shared-runs")
        if depth == length:
            found.append(shared.select("content", "start", "suffixes"))
            break
        kinds = saved(shared.where("open").groupBy("digit", "whole")
                      .agg(F.sum("copies").alias("all"), F.min(F.struct("content", "start", "suffixes")).alias("first")), "open-runs")
        found.append(shared.where("not open").select("content", "start", "suffixes"))
        found.append(shared.where("open").join(kinds.where("all > 1").select("digit", "whole"), ["digit", "whole"]).select("content", "start", "suffixes"))
        spans = (kinds.select("first.*", F.least("all", F.lit(2)).cast("int").alias("copies"))
                 .groupBy("content").agg(F.collect_list(F.struct("start", "suffixes", "copies")).alias("spans")))
        texts = saved(texts.select("content", "text").dropDuplicates(["content"]).join(spans.hint("merge"), "content"), "open-texts")
        sorted_ = texts
    return functools.reduce(DataFrame.union, found)


def _cut(text: bytes, suffixes: list[dict], length: int) -> tuple[list[dict], bytes]:
    """The spans that repeated passages cover, and the bytes outside them."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, [s["start"] for s in suffixes], 1)
    np.add.at(change, [s["start"] + s["suffixes"] + length - 1 for s in suffixes], -1)
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(covered, prepend=False)).tolist()
    return ([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])],
            np.frombuffer(text, np.uint8)[~covered[:-1]].tobytes())


def without_repeats(docs: DataFrame, length: int = LEAST_BYTES) -> DataFrame:
    """Every document without the passages that also stand elsewhere: ``doc_id, n_bytes, spans, kept``.

    A passage is any ``length`` bytes of UTF-8 text. All its copies go, whether
    they stand in one document or in several, and may overlap. ``spans`` are
    the removed parts, in bytes with the end exclusive, and ``kept`` is the rest
    as bytes, since a cut may fall inside a character.

    Reads ``doc_id`` and ``text``. Null texts are empty. Repeated rows are
    documents of their own, so each removes the other. A text has to fit into a
    task several times.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).withColumn("content", F.unhex(F.md5("text")))
    repeated = repeated_suffixes(texts.select("content", "text"), length).groupBy("content").agg(F.collect_set(F.struct("start", "suffixes")).alias("suffixes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            whole = [(s, t) if not s.is_valid else None for s, t in zip(batch.column(2), batch.column(1))]
            parts = [([], w[1].as_py()) if w else _cut(t.as_py(), s.as_py(), length) for w, t, s in zip(whole, batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()),
                                              pa.array([p[0] for p in parts], spans), pa.array([p[1] for p in parts], pa.binary())],
                                             names=["doc_id", "n_bytes", "spans", "kept"])

    return (texts.join(saved(repeated, "repeated-suffixes").hint("merge"), "content", "left").select("doc_id", "text", "suffixes")
            .mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses with its repeated passages, and a digest of what it keeps."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
