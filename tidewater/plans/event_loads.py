"""Daily loads of archived events into the partitioned event history.

The history table is partitioned by ``event_date`` (the processing date)
and every load stamps its rows with an increasing ``load_id``. Loading
appends by default, so loading a day twice doubles it; ``mode="replace"``
overwrites only that day's partition, which makes reruns idempotent.
Events are never deduplicated implicitly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import activity
from tidewater.operators import events as ev
from tidewater.session import fresh_dir
from tidewater.sinks.tables import (
    TableSpec, append_evolving, append_table, declare_table, insert_rows, overwrite_partitions, table_row_count,
)

log = logging.getLogger(__name__)


def history_spec(table: str) -> TableSpec:
    return TableSpec(table, ev.HISTORY_COLUMNS, ("event_date",),
                     comments={"event_date": "processing date of the archive folder",
                               "load_id": "yyyymmddNN: day loaded and attempt, increasing"},
                     properties={"layer": "history"}, comment="Daily-partitioned event history")


def declare_history(spark: SparkSession, table: str) -> None:
    declare_table(spark, history_spec(table))


def load_event_day(spark: SparkSession, lines: DataFrame, table: str, day: str, load_id: int,
                   mode: str = "append") -> int:
    """Load one archive day's lines into the history; returns rows loaded.

    ``lines`` holds the day's raw JSON lines (column ``line``). The table is
    created if missing, and its total row count is logged afterwards.
    """
    declare_history(spark, table)
    rows = ev.archive_lines_to_history(lines.select("line"), day, load_id)
    if mode == "append":
        added = append_table(rows, spark, table)
    elif mode == "replace":
        added = overwrite_partitions(rows, spark, table)
        if not added:  # the day is empty now: no new row names its partition
            nothing = spark.createDataFrame([], spark.table(table).drop("event_date").schema)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (event_date = DATE'{day}') SELECT * FROM {{nothing}}", nothing=nothing)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    log.info("loaded %d rows for %s; %s now holds %d rows", added, day, table, table_row_count(spark, table))
    return added


def load_event_day_with_lineage(spark: SparkSession, lines: DataFrame, table: str, day: str, load_id: int,
                                lineage_col: str = "archive_file") -> int:
    """Append a day with the archive file of each row as a new column.

    The column is added to the table first (additive only), so rows loaded
    before read it as NULL.
    """
    declare_history(spark, table)
    rows = ev.archive_lines_to_history(lines.select("line", "file_name"), day, load_id)
    rows = rows.withColumnRenamed("file_name", lineage_col)
    return append_evolving(rows, spark, table)


def remove_reloads(spark: SparkSession, table: str) -> int:
    """Keep only the latest load of each day; returns the days that changed.

    Only partitions with several loads are rewritten. Their remaining rows
    are written to a folder of their own first, as a table can't be read
    while it is replaced.
    """
    history = spark.table(table)
    loads = history.groupBy("event_date").agg(F.max("load_id").alias("load_id"), F.min("load_id").alias("first_load"))
    reloaded = loads.where("load_id > first_load").drop("first_load")
    staged = fresh_dir(spark, "latest_loads")
    history.join(reloaded, ["event_date", "load_id"]).write.parquet(staged)
    latest = spark.read.schema(history.schema).parquet(staged)
    days = latest.select("event_date").distinct().count()
    if days:
        overwrite_partitions(latest, spark, table)
        spark.catalog.refreshTable(table)
    return days


def set_up_history(spark: SparkSession, table: str, rows: list[tuple]) -> int:
    """Create the history table if missing, and insert rows given as text, in table order."""
    declare_history(spark, table)
    added = insert_rows(spark, table, rows)
    for day in spark.table(table).groupBy("event_date").count().orderBy("event_date").collect():
        log.info("%s holds %d rows for %s", table, day["count"], day["event_date"])
    return added


def renew_daily_users(events: DataFrame, root: str) -> DataFrame:
    """Store a summary of the users of each ``event_date`` in ``events`` below ``root``; returns all that are stored.

    A day loaded again renews its own summary only.
    """
    (activity.daily_users(events).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(root))
    return events.sparkSession.read.schema("users binary, event_date date").parquet(root)
