"""A stored table with one row per key, updated batch by batch.

The table is split by key hash. A batch is merged with the parts that hold its
keys, and only these are written anew, so the cost of a batch follows its keys
and not the size of the table.

Each batch writes its parts to a folder of its own and then records them. The
current version of a part is that of its latest recorded batch. Readers thus see
whole batches only, and a batch that runs again starts from the state before it
and replaces what it wrote the first time. Folders of earlier versions stay, so
that running readers can finish.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """The table below ``root``, with columns ``schema``, split by the hash of ``split_by``.

    ``split_by`` holds the key or a part of it. The number of ``parts`` is fixed
    when the table is first written; a part should fit well into one task. One
    stream writes to a table, with its batch numbers.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, split_by: Sequence[str], parts: int = 16):
        self.spark, self.root, self.schema, self.split_by, self.parts = spark, root.rstrip("/"), schema, split_by, parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.split_by), F.lit(self.parts)).cast("int")

    def _versions(self, before: int | None) -> dict[int, int]:
        """The latest recorded batch of each part, one entry per part."""
        commits = f"{self.root}/commits"
        self.spark.createDataFrame([], "part int").write.mode("ignore").parquet(f"{commits}/batch_id=-1")
        recorded = self.spark.read.schema("part int, batch_id long").parquet(commits)
        if before is not None:
            recorded = recorded.where(F.col("batch_id") < before)
        return {r["part"]: r["batch_id"] for r in recorded.groupBy("part").agg(F.max("batch_id").alias("batch_id")).collect()}

    def read(self, before: int | None = None, parts: set[int] | None = None) -> DataFrame:
        """The current rows, or those before a batch; of all parts or the given ones."""
        paths = [f"{self.root}/data/batch_id={batch}/part={part}" for part, batch in self._versions(before).items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as the whole content of the parts they fall in; returns them as stored."""
        folder = f"{self.root}/data/batch_id={batch_id}"
        rows.withColumn("part", self._part()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(folder)
        written = self.spark.read.schema(f"{self.schema}, part int").parquet(folder)
        written.select("part").distinct().coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/batch_id={batch_id}")
        return written.drop("part")

    def update(self, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge a batch with the stored rows of its parts; returns these parts as stored.

        ``merge`` takes old and new rows together and returns one row per key.
        """
        batch = batch.persist()
        try:
            touched = {r[0] for r in batch.select(self._part()).distinct().collect()}
            return self.replace(merge(self.read(batch_id, touched).unionByName(batch)), batch_id)
        finally:
            batch.unpersist()
