"""Reading landed Parquet tables and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = 1000) -> DataFrame:
    """A landed table read as a stream of the Parquet files that arrive.

    The table is a folder ``<name>.parquet`` of part files, or one file of
    that name. Each trigger takes the files that landed since the last one,
    at most ``max_files`` per micro-batch, so a large backlog is worked off
    in bounded batches.
    """
    table = landed_table(spark, data_dir, name)
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if any(path.endswith(f"/{name}.parquet") for path in table.inputFiles()[:1]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
