"""Erasing users from event stores, on made-up events."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tidewater.plans.erasure import EventStore, erase_from_store, erase_users
from tidewater.session import fresh_dir, fresh_name
from tidewater.sinks.tables import TableSpec, append_table, declare_table

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]

# Made-up messages; some are malformed on purpose. The flag says whether the row belongs to user "u 1".
MESSAGES = [
    (DAYS[0], b'{"user_id": "u 1", "n": 1}', True),
    (DAYS[0], b'{"n": 2, "user_id": "\\u0075 1"}', True),
    (DAYS[0], b'{"user_id": "U 1"}', False),
    (DAYS[0], b'{"user_id": "u 1 "}', False),
    (DAYS[0], b'{"user_id": null}', False),
    (DAYS[0], b'{"properties": {"user_id": "u 1"}}', False),
    (DAYS[0], b'[{"user_id": "u 1"}]', False),
    (DAYS[0], b'{"user_id": "u 1"} x', False),
    (DAYS[0], b'{"user_id": "u 1", "name": "\xff"}', False),
    (DAYS[0], b"", False),
    (DAYS[0], None, False),
    (DAYS[1], b'{"user_id": "u 1"}', True),
    (DAYS[1], b'{"user_id": "u 1"}', True),
    (DAYS[2], b'{"user_id": 7}', False),
    (None, b'{"user_id": "u 1"}', True),
    (None, b'{"user_id": "other"}', False),
]


@pytest.fixture
def database(spark):
    name = fresh_name("erasure")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_dir(spark, name)}'")
    return name


def stored(spark, table, rows, schema):
    df = spark.createDataFrame(rows, schema)
    declare_table(spark, TableSpec(table, tuple(df.dtypes), ("day",)))
    append_table(df, spark, table)


def files(spark, table, day):
    found = spark.table(table).where(F.col("day") == F.lit(day)).select("_metadata.file_path").distinct().collect()
    return {(r[0], os.stat(r[0].removeprefix("file:")).st_mtime_ns) for r in found}


def test_messages_of_a_user_go_and_all_others_stay(spark, database):
    store = EventStore("messages", f"{database}.messages", "day", "payload", in_json=True)
    stored(spark, store.table, [(day, payload) for day, payload, _ in MESSAGES], "day date, payload binary")
    untouched = files(spark, store.table, DAYS[2])
    report = erase_from_store(spark, store, ["u 1"])
    want = [("messages", day, sum(hit for d, _, hit in MESSAGES if d == day), sum(not hit for d, _, hit in MESSAGES if d == day))
            for day in [*DAYS, None]]
    assert normalise(report.collect()) == normalise(want)
    left = normalise(spark.table(store.table).select("day", "payload").collect())
    assert left == normalise([(day, payload) for day, payload, hit in MESSAGES if not hit])
    assert files(spark, store.table, DAYS[2]) == untouched
    assert erase_from_store(spark, store, ["u 1"]).agg(F.sum("removed")).first()[0] == 0


def test_several_stores_and_days_that_end_up_empty(spark, database):
    rows = [(DAYS[0], "a", 1), (DAYS[0], "b", 2), (DAYS[1], "a", 3), (None, "a", 4), (DAYS[2], None, 5), (DAYS[2], "A", 6)]
    stores = [EventStore(name, f"{database}.{name}", "day", "user_id") for name in ("one", "two")]
    for store in stores:
        stored(spark, store.table, rows, "day date, user_id string, n int")
    report = erase_users(spark, stores, ["a", "b"])
    for store in stores:
        assert normalise(spark.table(store.table).select("n").collect()) == [(5,), (6,)]
    counts = [(DAYS[0], 2, 0), (DAYS[1], 1, 0), (None, 1, 0), (DAYS[2], 0, 2)]
    assert normalise(report.collect()) == normalise([(s.name, *c) for s in stores for c in counts])


def test_an_empty_store_and_no_users(spark, database):
    store = EventStore("events", f"{database}.events", "day", "user_id")
    stored(spark, store.table, [], "day date, user_id string")
    assert erase_from_store(spark, store, ["a"]).collect() == []
    append_table(spark.createDataFrame([(DAYS[0], "a")], "day date, user_id string"), spark, store.table)
    assert normalise(erase_from_store(spark, store, []).collect()) == [("events", DAYS[0], 0, 1)]
