"""Placing documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming its next free slot, until
the table is full. A key's slot then names its shard in constant time. Shards
get equal shares within one slot, and when a shard is added or removed, few
other keys move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents

#: Slots of the table: a prime, at least 100 times the number of shards.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its place in ``shards``) of each slot.

    Raises ``ValueError`` when there are no shards, more shards than slots or
    repeated names, or when ``size`` is not a prime.
    """
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("give one to `size` different shard names")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime, not {size}")
    wish, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        wish.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[wish[shard]] >= 0:
                wish[shard] = (wish[shard] + step[shard]) % size
            table[wish[shard]] = shard
            free -= 1
            if not free:
                return table


def place(df: DataFrame, key: Sequence[str], shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """Every row of ``df``, all columns kept, with its ``slot`` and ``shard``.

    Columns of these two names are replaced. Rows with equal keys go to one
    shard; a null is a key like any other. The broadcast table has ``size``
    rows, whatever the size of ``df``.
    """
    spark = df.sparkSession
    table = spark.createDataFrame([(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size))],
                                  "slot int, shard string")
    columns = [c for c in df.columns if c not in ("slot", "shard")]
    placed = df.select(*columns, F.pmod(F.xxhash64(*key), F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*columns, "slot", "shard")


def write_shards(df: DataFrame, key: Sequence[str], path: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> None:
    """Write the rows of ``df`` as Parquet to one folder for each shard below ``path``, which must not exist yet."""
    placed = place(df, key, shards, size).drop("slot")
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: ``doc_id, slot, shard``."""
    return place(documents(spark, data_dir), ["doc_id"]).select("doc_id", "slot", "shard")
