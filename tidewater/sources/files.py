"""File sources: typed CSV, inferred CSV, JSON days and NDJSON, and a file listing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header, by a fixed schema.

    Columns are taken by position. A field that does not fit its type becomes
    NULL and the row stays (PERMISSIVE), so nothing is dropped on read. Quoted
    fields may hold line breaks; without ``multi_line`` they may not, and one
    large file is read by several tasks.
    """
    return spark.read.schema(schema).options(header=True, mode="PERMISSIVE", escape='"', multiLine=multi_line).csv(path)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a file's blocks, in order, with their place among the odd lines of the block."""
    last, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block = batch.column("file"), batch.column("block")
        first = np.ones(batch.num_rows, bool)
        first[0] = (file[0], block[0]) != last
        first[1:] = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])).to_numpy(zero_copy_only=False)
        odd = batch.column("odd").to_numpy()
        sums = count + np.cumsum(odd, dtype=np.int64)
        starts = np.flatnonzero(first)
        # What earlier blocks of the task add to the sum of each line.
        earlier = np.repeat([0, *(sums - odd)[starts]], np.diff([0, *starts, len(odd)]))
        odd_lines = sums - earlier
        last, count = (file[-1], block[-1]), int(odd_lines[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odd_lines), pa.array(first)], names=[*batch.schema.names, "odd_lines", "first"])


def csv_records(lines: DataFrame) -> DataFrame:
    """The records of CSV files whose quoted fields may hold line breaks: ``file, record, is_header``.

    Reads ``file, block, line, value`` as a scan of text files gives them: each
    block in one task, with its lines in order. Only a line with an odd number of
    quotes begins or ends a record of several lines, so counting such lines tells
    records apart. They are counted block by block and added up, and no task needs
    a whole file. Only the lines of such records are shuffled; all others stay
    where they are read. A file whose quotes don't pair up fails the read.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("odd", quotes % 2)
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = (lines.groupBy("file", "block").agg(F.sum("odd").alias("odd_lines"))
              .select("file", "block", (F.sum("odd_lines").over(in_file) - F.col("odd_lines")).alias("before"),
                      (F.sum("odd_lines").over(Window.partitionBy("file")) % 2 == 0).alias("paired")))
    counted = lines.select("file", "block", "line", "value", "odd").mapInArrow(
        _counted, "file string, block long, line long, value string, odd int, odd_lines long, first boolean")
    # One row a block, so small at any size. A block that was not counted must not lose its lines.
    moved = F.raise_error(F.concat(F.lit("blocks changed during the read of "), F.col("file"))).cast("long")
    placed = (counted.join(F.broadcast(blocks), ["file", "block"], "left")
              .withColumn("odd_lines", F.coalesce("before", moved) + F.col("odd_lines"))
              .withColumn("is_header", (F.col("block") == 0) & F.col("first")))
    unpaired = F.raise_error(F.concat(F.lit("a quote is not closed in "), F.col("file"))).cast("string")
    placed = placed.withColumn("value", F.when(F.col("paired"), F.col("value")).otherwise(unpaired))
    whole = (F.col("odd") == 0) & (F.col("odd_lines") % 2 == 0)
    parts = (placed.where(~whole).groupBy("file", F.ceil(F.col("odd_lines") / 2).alias("number"))
             .agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("lines"), F.max("is_header").alias("is_header")))
    joined = parts.select("file", F.array_join("lines.value", "\n").alias("record"), "is_header")
    return placed.where(whole).select("file", F.col("value").alias("record"), "is_header").union(joined)


def read_csv_in_blocks(spark: SparkSession, path: str, schema: StructType | str, mode: str = "PERMISSIVE") -> DataFrame:
    """Like ``read_csv_typed``, but several tasks read one large file, also where quoted fields hold line breaks.

    Fields that hold quotes must be quoted and double them, as CSV writers do.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value")
    records = csv_records(lines).where("not is_header").withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("trim(record) != ''")
    ddl = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return records.select(F.from_csv("record", ddl, {"mode": mode, "escape": '"'}).alias("fields")).select("fields.*")


def read_ndjson(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read typed newline-delimited JSON; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_archive_day(spark: SparkSession, root: str, day: str, date_column: str = "archive_date") -> DataFrame:
    """Raw lines of one day of a JSON-lines archive laid out as ``<date_column>=<day>`` folders.

    Reading the root with a filter on the folder column lets Spark prune to
    the one day's folder. A day without a folder yields no rows.
    """
    lines = spark.read.text(root)
    day_lines = lines.where(F.col(date_column) == F.lit(day).cast("date"))
    return day_lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
                            F.col(date_column))


def file_inventory(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Data files below a folder: path, modification time and size.

    Uses the ``binaryFile`` source without reading contents. Hidden files
    (names starting with ``_`` or ``.``) and empty files are left out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", "modificationTime", "length"))
    base = root.rstrip("/").split(":", 1)[-1] + "/"
    # Path below the root: what follows the root's text in the full URI.
    rel = F.substr(F.col("path"), F.locate(base, F.col("path")) + F.lit(len(base)))
    return (files.withColumn("file_path", rel)
            .where(F.col("file_path").startswith(prefix) & (F.col("length") > 0))
            .select("file_path", F.col("modificationTime").alias("arrived_at"),
                    F.col("length").alias("size_bytes")))
