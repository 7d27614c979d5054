"""Joining the many small files of a streamed archive into few large ones.

Joined files go to a store of their own, and a record then says which files they
replace. Readers take the files that are current by these records, so they see
each line once at any time: before, during and after a run. A run that broke off
left no record, so what it wrote is ignored and the next run starts anew. Files
that arrive meanwhile are in no record and stay current. Nothing is deleted:
``replaced_files`` lists what may go once no reader needs it.

One compaction runs at a time; the stream may run on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAY = r"archive_date=([^/]+)"
BATCH = r"batch_id=([0-9]+)"


class CompactedArchive:
    """The archive of text lines below ``archive``, in folders ``archive_date=<day>``, with joined files in ``store``."""

    def __init__(self, spark: SparkSession, archive: str, store: str):
        self.spark, self.archive, self.store = spark, archive.rstrip("/"), store.rstrip("/")

    def _listed(self, root: str) -> DataFrame:
        """Files below a folder, without reading them; ``file`` is the name that Spark gives with each line."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
        return files.select("path", F.col("_metadata.file_path").alias("file"), F.col("length").alias("bytes"))

    def replaced_files(self) -> DataFrame:
        """Files that a joined one stands for: ``file, run``."""
        commits = f"{self.store}/commits"
        self.spark.createDataFrame([], "file string").write.mode("ignore").parquet(f"{commits}/run=none")
        return self.spark.read.schema("file string, run string").parquet(commits)

    def current_files(self) -> DataFrame:
        """The files that together hold every line once: ``path, file, bytes, day``."""
        replaced = self.replaced_files()
        self.spark.createDataFrame([], "value string").write.mode("ignore").text(f"{self.store}/data/run=none")
        joined = (self._listed(f"{self.store}/data").withColumn("run", F.regexp_extract("path", "/run=([^/]+)", 1))
                  .join(replaced.select("run").distinct(), "run", "left_semi").drop("run"))
        return (self._listed(self.archive).unionByName(joined).join(replaced, "file", "left_anti")
                .where("bytes > 0").withColumn("day", F.regexp_extract("path", DAY, 1)))

    def _lines(self, paths: list[str]) -> DataFrame:
        return self.spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)

    def read(self) -> DataFrame:
        """All lines as they stand now: ``archive_date, line``."""
        paths = [r["path"] for r in self.current_files().select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], "archive_date date, line string")
        day = F.regexp_extract("_metadata.file_path", DAY, 1).cast("date")
        return self._lines(paths).select(day.alias("archive_date"), F.col("value").alias("line"))

    def compact(self, target_bytes: int = 128 * 2**20) -> int:
        """Join files of less than half the target size, day by day; returns how many were replaced.

        Joined files have between half and one and a half times the target size,
        but for the last of a day. A stream may write its newest batch again
        after a failure, so that batch waits for the next run.
        """
        run = uuid.uuid4().hex
        batch = F.regexp_extract("path", BATCH, 1).try_cast("long")
        settled = F.coalesce(batch < F.max(batch).over(Window.partitionBy(F.lit(1))), F.lit(True))
        ahead = Window.partitionBy("day").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        small = self.current_files().withColumn("settled", settled).where(F.col("settled") & (F.col("bytes") < target_bytes / 2))
        bins = small.withColumn("bin", F.floor(F.coalesce(F.sum("bytes").over(ahead), F.lit(0)) / target_bytes))
        plan = bins.withColumn("files", F.count("*").over(Window.partitionBy("day", "bin"))).where("files > 1")
        # The plan is stored first: listing the folder again later would find other files.
        plan.select("path", "file", "day", "bin").write.parquet(f"{self.store}/plans/run={run}")
        plan = self.spark.read.parquet(f"{self.store}/plans/run={run}")
        paths = [r["path"] for r in plan.select("path").collect()]
        if paths:
            (self._lines(paths).select("value", F.col("_metadata.file_path").alias("file")).join(plan, "file")
             .select("value", F.col("day").alias("archive_date"), "bin").repartition("archive_date", "bin")
             .write.option("lineSep", "\n").partitionBy("archive_date", "bin").text(f"{self.store}/data/run={run}"))
            plan.select("file").coalesce(1).write.parquet(f"{self.store}/commits/run={run}")
        return len(paths)
