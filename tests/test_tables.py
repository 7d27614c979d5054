"""Loading modes: full refresh, partition overwrite, atomic replace, schema evolution."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.plans import event_loads, medallion, sales_load
from tidewater.session import fresh_dir, fresh_name
from tidewater.sinks import tables


def _db(spark, label):
    root = fresh_dir(spark, label)
    db = fresh_name(label)
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/warehouse'")
    return root, db


def test_partition_overwrite_keeps_other_partitions(spark):
    root, db = _db(spark, "parts")
    spec = tables.TableSpec(f"{db}.t", (("v", "bigint"), ("d", "date")), ("d",))
    tables.declare_table(spark, spec)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    tables.append_table(spark.createDataFrame([(1, d1), (2, d2)], "v bigint, d date"), spark, spec.name)
    tables.overwrite_partitions(spark.createDataFrame([(3, d2)], "v bigint, d date"), spark, spec.name)
    assert sorted(tuple(r) for r in spark.table(spec.name).collect()) == [(1, d1), (3, d2)]
    tables.overwrite_table(spark.createDataFrame([(4, d2)], "v bigint, d date"), spark, spec.name)
    assert [tuple(r) for r in spark.table(spec.name).collect()] == [(4, d2)]
    # The session setting is restored after each write.
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_append_evolving_adds_column_old_rows_null(spark):
    root, db = _db(spark, "evolve")
    spec = tables.TableSpec(f"{db}.t", (("v", "bigint"),))
    tables.declare_table(spark, spec)
    tables.append_table(spark.createDataFrame([(1,)], "v bigint"), spark, spec.name)
    tables.append_evolving(spark.createDataFrame([(2, "x")], "v bigint, extra string"), spark, spec.name)
    assert sorted(tuple(r) for r in spark.table(spec.name).collect()) == [(1, None), (2, "x")]


def test_replace_keeps_table_on_malformed_input(spark):
    root, db = _db(spark, "replace")
    good, bad = f"{root}/good.json", f"{root}/bad.json"
    row = {"order_id": "o1", "customer_name": "A", "product": "p", "quantity": 2, "price": 1.5,
           "order_date": "2024-01-01", "region": "R"}
    spark.createDataFrame([(json.dumps(row),)], "value string").write.text(good)
    # A made-up input whose second line is truncated.
    spark.createDataFrame([(json.dumps(row),), ('{"order_id": "o2", "quan',)], "value string").coalesce(1).write.text(bad)
    table = f"{db}.sales"
    assert sales_load.load_ndjson_replace(spark, good, table, f"{root}/versions") == 1
    with pytest.raises(Exception):
        sales_load.load_ndjson_replace(spark, bad, table, f"{root}/versions")
    assert [r.order_id for r in spark.table(table).collect()] == ["o1"]
    assert sales_load.load_ndjson_replace(spark, good, table, f"{root}/versions") == 1
    assert spark.table(table).count() == 1


def test_event_day_append_doubles_replace_does_not(spark, sf001):
    root, db = _db(spark, "days")
    table = f"{db}.h"
    archive = spark.read.parquet(f"{sf001}/event_archive.parquet")
    lines = archive.where(F.col("archive_date") == F.lit("2024-03-05").cast("date"))
    n = event_loads.load_event_day(spark, lines, table, "2024-03-05", 2024030501)
    assert n > 0
    event_loads.load_event_day(spark, lines, table, "2024-03-05", 2024030502)
    assert spark.table(table).count() == 2 * n
    event_loads.load_event_day(spark, lines, table, "2024-03-05", 2024030503, mode="replace")
    event_loads.load_event_day(spark, lines, table, "2024-03-05", 2024030504, mode="replace")
    assert spark.table(table).count() == n
    assert {r.load_id for r in spark.table(table).collect()} == {2024030504}


def test_medallion_rerun_gives_same_tables(spark, sf001):
    root, db = _db(spark, "medallion")
    cfg = medallion.MedallionConfig(database=db, export_path=f"{root}/export")
    raw = jobs._raw_invoices(spark, sf001)
    first = medallion.run_medallion(spark, raw, cfg)
    gold1 = sorted(tuple(r) for r in spark.table(first).collect())
    silver1 = spark.table(cfg.table(cfg.silver)).count()
    second = medallion.run_medallion(spark, raw, cfg)
    assert sorted(tuple(r) for r in spark.table(second).collect()) == gold1
    assert spark.table(cfg.table(cfg.silver)).count() == silver1
    bronze = spark.table(cfg.table(cfg.bronze))
    assert bronze.count() == raw.count()


def test_silver_rerun_reads_only_window_partitions(spark, sf001):
    root, db = _db(spark, "window")
    cfg = medallion.MedallionConfig(database=db)
    medallion.load_bronze(spark, jobs._raw_invoices(spark, sf001), cfg)
    bronze = spark.table(cfg.table(cfg.bronze)).where(
        F.col("partition_date").between(F.lit("2021-06-01").cast("date"), F.lit("2021-06-14").cast("date")))
    plan = bronze._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_date" in plan


def test_insert_rows_converts_to_table_types(spark):
    root, db = _db(spark, "insert")
    spec = tables.TableSpec(f"{db}.t", (("id", "string"), ("at", "timestamp"), ("d", "date")), ("d",))
    tables.declare_table(spark, spec)
    # Made-up literal rows.
    n = tables.insert_rows(spark, spec.name, [("e1", dt.datetime(2024, 1, 1, 10), dt.date(2024, 1, 1)),
                                              ("e2", None, dt.date(2024, 1, 2))])
    assert n == 2
    assert sorted(tuple(r) for r in spark.table(spec.name).collect()) == [
        ("e1", dt.datetime(2024, 1, 1, 10), dt.date(2024, 1, 1)), ("e2", None, dt.date(2024, 1, 2))]


def test_failed_bronze_refresh_keeps_previous_version(spark, sf001):
    root, db = _db(spark, "bronze_safe")
    cfg = medallion.MedallionConfig(database=db, database_location=f"{root}/warehouse")
    raw = jobs._raw_invoices(spark, sf001)
    medallion.load_bronze(spark, raw, cfg)
    before = spark.table(cfg.table(cfg.bronze)).count()
    # A made-up failure in the middle of the load.
    broken = raw.withColumn("country", F.when(F.col("invoice_no") == "500001", F.raise_error(F.lit("failed load")))
                            .otherwise(F.col("country")))
    with pytest.raises(Exception):
        medallion.load_bronze(spark, broken, cfg)
    assert spark.table(cfg.table(cfg.bronze)).count() == before == raw.count()
    medallion.load_bronze(spark, raw.where(~F.col("invoice_no").eqNullSafe("500001")), cfg)
    assert spark.table(cfg.table(cfg.bronze)).count() == before - raw.where(F.col("invoice_no") == "500001").count()
