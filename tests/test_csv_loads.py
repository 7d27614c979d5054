"""CSV files loaded on request and as they land."""

from __future__ import annotations

import pytest

from tidewater.plans import csv_loads
from tidewater.session import fresh_dir, fresh_name
from tidewater.streaming.common import run_until_caught_up


def _write(spark, path, text):
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def test_load_csv_appends_and_keeps_table_types(spark):
    root = fresh_dir(spark, "csv")
    db = fresh_name("csv")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/wh'")
    table = f"{db}.contacts"
    # Made-up contact files.
    _write(spark, f"{root}/f1", 'id,name,email\n1,"Doe, Jo",jo@example.org\n2,Ann,ann@example.org\n')
    _write(spark, f"{root}/f2", "id,name,email\n3,Bo,bo@example.org\n")
    _write(spark, f"{root}/bad", "id,name,email\n4x,Bad,bad@example.org\n")
    assert csv_loads.load_csv(spark, f"{root}/f1", table) == 2
    assert csv_loads.load_csv(spark, f"{root}/f2", table) == 1
    with pytest.raises(Exception):
        csv_loads.load_csv(spark, f"{root}/bad", table)
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert rows == [(1, "Doe, Jo", "jo@example.org"), (2, "Ann", "ann@example.org"), (3, "Bo", "bo@example.org")]


def test_csv_stream_takes_new_files_once(spark):
    root = fresh_dir(spark, "csv_stream")
    db = fresh_name("csv_stream")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/wh'")
    table = f"{db}.contacts"
    schema = "id BIGINT, name STRING, email STRING"
    _write(spark, f"{root}/landing/a", "id,name,email\n1,Ann,ann@example.org\n")
    run_until_caught_up(csv_loads.start_csv_ingest(spark, f"{root}/landing", table, schema, f"{root}/cp"))
    _write(spark, f"{root}/landing/b", "id,name,email\n2,Bo,bo@example.org\n")
    run_until_caught_up(csv_loads.start_csv_ingest(spark, f"{root}/landing", table, schema, f"{root}/cp"))
    run_until_caught_up(csv_loads.start_csv_ingest(spark, f"{root}/landing", table, schema, f"{root}/cp"))
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 2]


def test_types_are_detected_from_all_files(spark):
    root = fresh_dir(spark, "csv_types")
    db = fresh_name("csv_types")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/wh'")
    # Made-up customers.
    rows = [(1, "007", "2024-01-31", ' "Jo",\n Doe ', None), (-2, "12", None, "line\r\nbreak", None), (2**40, "x", "2023-12-01", "", None)]
    names = "id long, code string, joined string, note string, empty string"
    (spark.createDataFrame(rows, names).repartition(3).write
     .options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{root}/files"))
    for n in (1, 2):
        assert csv_loads.load_csv(spark, f"{root}/files", f"{db}.customers") == 3
        loaded = spark.table(f"{db}.customers")
        assert dict(loaded.dtypes) == {"id": "bigint", "code": "string", "joined": "date", "note": "string", "empty": "string"}
        got = sorted((r["id"], r["code"], r["joined"] and str(r["joined"]), r["note"], r["empty"]) for r in loaded.collect())
        assert got == sorted([(*r[:3], r[3] or None, None) for r in rows] * n)
