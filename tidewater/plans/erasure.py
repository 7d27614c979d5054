"""Erasing the events of users who ask for it from every store that holds them.

A store is a table partitioned by day. Only the days that hold rows of those
users are written again, so the work follows the days in which the users were
active. An erasure that stops halfway is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.rows import select_where
from tidewater.session import fresh_dir
from tidewater.sinks.tables import overwrite_partitions


@dataclass(frozen=True)
class EventStore:
    """A table of events partitioned by the date column ``day``.

    ``user`` is the column with the user id. With ``in_json``, it holds a JSON
    object, as text or bytes, with the id as text under ``user_id``.
    """

    name: str
    table: str
    day: str
    user: str = "user_id"
    in_json: bool = False


def _with_owner(rows: DataFrame, store: EventStore) -> DataFrame:
    """``rows`` with ``_owner``, the user id; NULL for rows of nobody, malformed ones included."""
    if not store.in_json:
        return rows.withColumn("_owner", F.col(store.user))
    text = F.col(store.user).cast("string")
    parsed = J.with_json(rows, F.when(F.is_valid_utf8(text), text), "_event")
    event = F.col("_event")
    return parsed.withColumn("_owner", F.when(J.field_type(event, "$.user_id") == "STRING", J.get(event, "$.user_id", "string")))


def _on_days(day: str, days: Sequence) -> Column:
    known = F.col(day).isin([d for d in days if d is not None])
    return F.coalesce(known, F.lit(None in days))


def erase_from_store(spark: SparkSession, store: EventStore, user_ids: Sequence[str]) -> DataFrame:
    """Remove all rows of ``user_ids`` from one store.

    Returns ``store, day, removed, kept`` for each day that held rows. Ids
    match exactly, case and spaces included. Other rows stay as they are.
    """
    table = spark.table(store.table)
    theirs = F.coalesce(F.col("_owner").isin(list(user_ids)), F.lit(False))
    counted = fresh_dir(spark, "erased")
    (_with_owner(table, store).select(F.col(store.day).alias("day"), theirs.alias("theirs")).groupBy("day")
     .agg(F.count_if("theirs").alias("removed"), F.count_if(~F.col("theirs")).alias("kept"))
     .select(F.lit(store.name).alias("store"), "day", "removed", "kept").coalesce(1).write.parquet(counted))
    report = spark.read.schema("store string, day date, removed bigint, kept bigint").parquet(counted)

    touched = report.where("removed > 0").collect()  # one row a day
    shared = [r["day"] for r in touched if r["kept"]]
    if shared:
        rows = _with_owner(table.where(_on_days(store.day, shared)), store)
        overwrite_partitions(select_where(rows, ~theirs, [F.col(f"`{c}`") for c in table.columns]), spark, store.table)
    nothing = spark.createDataFrame([], table.drop(store.day).schema)
    for day in (r["day"] for r in touched if not r["kept"]):  # no row is left to name the partition
        value = "NULL" if day is None else f"DATE'{day}'"
        spark.sql(f"INSERT OVERWRITE TABLE {store.table} PARTITION (`{store.day}` = {value}) SELECT * FROM {{nothing}}", nothing=nothing)
    spark.catalog.refreshTable(store.table)
    return report


def erase_users(spark: SparkSession, stores: Sequence[EventStore], user_ids: Sequence[str]) -> DataFrame:
    """Remove all rows of ``user_ids`` from every store; returns the days of all stores."""
    return reduce(DataFrame.union, [erase_from_store(spark, store, user_ids) for store in stores])
