"""Loading CSV files into tables: files on request, or each file as it lands."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tidewater.sinks.tables import append_table
from tidewater.sources.files import read_csv_in_blocks

log = logging.getLogger(__name__)


def detected_types(rows: DataFrame) -> StructType:
    """The types that fit columns of text: BIGINT, DATE or else STRING.

    A column is of a type if every value reads as it and is written the same way
    again. Codes with leading zeros thus stay text, and so does an empty column.
    """
    def fits(name: str, type_: str) -> Column:
        value = F.col(f"`{name}`")
        return F.bool_and(F.when(value.isNotNull(), value.eqNullSafe(value.try_cast(type_).cast("string"))))

    found = rows.agg(*[fits(c, t).alias(f"{t}{i}") for i, c in enumerate(rows.columns) for t in ("bigint", "date")]).first()
    return StructType([StructField(c, LongType() if found[f"bigint{i}"] else DateType() if found[f"date{i}"] else StringType())
                       for i, c in enumerate(rows.columns)])


def load_csv(spark: SparkSession, path: str, table: str) -> int:
    """Append a CSV file with a header, or a folder of them, to ``table``; returns rows added.

    Quoted fields may hold line breaks; empty fields are NULL. Types are detected
    from all values when the table is created. Later loads keep the table's
    types, and one with a value that does not fit appends nothing.
    """
    names = spark.read.options(header=True, escape='"').csv(path).columns
    text = read_csv_in_blocks(spark, path, StructType([StructField(n, StringType()) for n in names]), mode="FAILFAST")
    text = text.select([F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names])
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], detected_types(text)).write.saveAsTable(table)
    types = {f.name: f.dataType for f in spark.table(table).schema.fields}

    def typed(name: str) -> Column:
        value = F.col(f"`{name}`")
        misfit = F.raise_error(F.concat(F.lit(f"{name} is no {types[name].simpleString()}: "), value)).cast(types[name])
        return F.when(value.isNull(), None).otherwise(F.coalesce(value.try_cast(types[name]), misfit)).alias(name)

    added = append_table(text.select([typed(n) for n in names]), spark, table)
    log.info("appended %d rows from %s to %s", added, path, table)
    return added


def start_csv_ingest(spark: SparkSession, folder: str, table: str, schema: StructType | str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append each CSV file that lands in ``folder`` to ``table``.

    Files of any extension, also in subfolders, are taken (names starting
    with ``_`` or ``.`` are skipped); each file path is taken once (a file
    replaced under the same name is not reloaded; load it with ``load_csv``).
    A row that does not fit the schema stops the query, so nothing of a bad
    file is committed; after the file is fixed or removed, a restart resumes
    from the checkpoint.
    """
    stream: DataFrame = (spark.readStream.schema(schema).options(header=True, mode="FAILFAST", escape='"', recursiveFileLookup=True).csv(folder))
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.toTable(table)
