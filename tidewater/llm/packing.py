"""Packing documents into training sequences of bounded length.

Documents are turned into token ids and cut where they exceed a sequence. The
pieces go online, in one pass per task, into the open sequence that they fill
best. A fixed number of sequences is open; a bitset over their free places
finds the best fit, and the fullest closes first. Tasks share nothing, so no
row is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 4096
END_OF_DOCUMENT = 2
#: Documents whose pieces are held at once before they are handed on.
BATCH_DOCUMENTS = 256

#: The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space longer than the split pattern can go through.
LONG_SPACE = re.compile("[\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def byte_level_encoder(vocabulary: str):
    """A function from text to token ids, for the JSON text of a byte-level BPE tokenizer file.

    The file lists tokens in the order of their merges and writes bytes as
    printable characters.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    content = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for space in LONG_SPACE.finditer(text):
            # White space is one part for the pattern, but for a last character that goes with the word behind it.
            end = space.end() - (space.end() < len(text) and not text.startswith(tuple(special), space.end()))
            ids += encoding.encode(text[done:space.start()], allowed_special="all", disallowed_special=())
            ids += unsplit.encode_ordinary(text[space.start():end])
            done = end
        return ids + encoding.encode(text[done:], allowed_special="all", disallowed_special=())

    return encode


class OpenSequences:
    """Best fit over a fixed number of open sequences."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count, self.made = size, most, 0, 0
        self.free = 0  # bit f is set when a sequence with f free places is open
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of this length."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.made
            self.made += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - free


def pack(docs: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """All documents as pieces placed in sequences of at most ``size`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document is
    its token ids and an end mark. Null and empty texts are the end mark
    alone. Only a document longer than a sequence is cut, into whole
    sequences and a shorter first piece. Returns ``doc_id, piece, start,
    length, ids, sequence_id, offset``; ``ids`` holds the piece's tokens as
    little-endian unsigned 32-bit integers. Repeated rows are packed each.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(vocabulary.value)
        bins = OpenSequences(size, most_open)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                yield from pieces(part.column(0), part.column(1), encode, bins, first_id)

    def pieces(doc_ids, texts, encode, bins, first_id):
        rows = []
        for doc_id, text in zip(doc_ids.to_pylist(), texts):
            ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
            start, end = 0, len(ids) % size or size
            for piece in range(-(-len(ids) // size)):
                sequence, offset = bins.place(end - start)
                rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes(), first_id + sequence, offset))
                start, end = end, end + size
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        names = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands, with a checksum of its tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (pack(documents(spark, data_dir), path)
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))
