"""Hourly, daily and monthly summaries, and tables kept current."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, normalise
from tidewater import jobs
from tidewater.operators import actions, contacts, events, invoices, quality, weather
from tidewater.plans import event_loads
from tidewater.session import fresh_dir, fresh_name


def test_late_lines_and_trend_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(jobs.invoice_late_lines(spark, folder), folder, invoices.LATE_LINES_SQL)
        assert_same(jobs.dq_results_trend(spark, folder), folder, quality.RESULTS_TREND_SQL)


def test_late_lines_cases(spark):
    rows = [("1", "20-03-2021 9.00")] * 2 + [("1", "12-03-2021 9.00"), ("1", "13-03-2021 9.00"), ("1", "28-02-2021 10.30"),
            ("2", "01-03-2021 9.00"), ("2", "20-03-2021 9.00"), (None, "01-01-2021 9.00"), ("3", "31-02-2021 9.00"), ("3", "n/a"), ("3", None)]
    found = invoices.late_lines(spark.createDataFrame(rows, "invoice_no string, invoice_date string"))
    assert normalise(found.collect()) == [(2021, 2, 1, 1, 1), (2021, 3, 6, 2, 2)]


def test_daily_weather_counts_an_observation_once(spark):
    rows = [(1, 7, 5.0, 1.0, "2024-03-01 23:45", "2024-03-01 23:46"), (2, 7, 6.0, 3.0, "2024-03-01 23:45", "2024-03-02 00:01"),
            (3, 7, 0.0, 2.0, "2024-03-01 10:00", "2024-03-01 10:01"), (4, 7, -1.0, 0.0, "2024-03-02 00:00", "2024-03-02 00:01")]
    times = {c: F.to_timestamp(c) for c in ("recorded_at", "fetched_at")}
    seen = spark.createDataFrame(rows, "response_id long, location_id long, temperature double, windspeed double, recorded_at string, fetched_at string")
    got = weather.daily_summary(seen.withColumns(times)).select(F.dayofmonth("day"), "observations", "min_temperature", "max_temperature",
                                                               "avg_temperature", "max_windspeed")
    assert normalise(got.collect()) == [(1, 2, 0.0, 6.0, 3.0, 3.0), (2, 1, -1.0, -1.0, -1.0, 0.0)]


def test_hourly_actions(spark, sf001):
    want = defaultdict(lambda: [0, set()])
    once = {r["message_id"]: json.loads(r["payload"]) for r in spark.read.parquet(f"{sf001}/action_messages.parquet").collect()}
    for m in once.values():
        if m.get("timestamp") is not None:
            group = want[int(m["timestamp"] // 3600), m.get("action")]
            group[0] += 1
            group[1] |= {m.get("user_id")} - {None}
    found = jobs.action_hourly_counts(spark, sf001).select((F.unix_timestamp("hour_start") / 3600).cast("int"), "action", "actions", "users")
    assert normalise(found.collect()) == normalise([(*k, n, len(users)) for k, (n, users) in want.items()])


def test_counts_of_several_batches_add_up(spark):
    rows = [(u, a, float(t)) for u, a, t in random.Random(1).choices([(1, "tap", 10), (None, "tap", 20), (2, None, 3700), (1, "tap", 30)], k=60)]
    whole = spark.createDataFrame(rows, "user_id long, action string, timestamp double")
    parts = actions.counts_by_user(whole.limit(20)).union(actions.counts_by_user(whole.exceptAll(whole.limit(20))))
    assert normalise(actions.hourly_counts(parts).collect()) == normalise(actions.hourly_counts(actions.counts_by_user(whole)).collect())


def test_contact_records_in_any_order(spark):
    """Made-up contact files."""
    head = "id,name,email\n"
    uploads = [(1, 10, head + '1,Ann,a@x.org\n2,"B, ""b""",\n1,Anna,'), (2, 30, head + "1,,new@x.org\n,No Id,n@x.org"), (3, 20, head + "2,Late,l@x.org\n3,Cy,c@x.org"),
               (4, 40, head + "1,Bad,b@x.org\nx,Y,z"), (5, 50, "")]
    frame = spark.createDataFrame(uploads, "upload_id long, arrived_at long, content string")
    want = [(1, None, "new@x.org", 2), (2, "Late", "l@x.org", 3), (3, "Cy", "c@x.org", 3)]
    batches = [contacts.latest_records(contacts.with_parsed(frame.where(c))) for c in ("upload_id in (2, 4)", "upload_id in (1, 3, 5)")]
    for a, b in (batches, batches[::-1]):
        assert normalise(contacts.current_records(a.union(b)).select("id", "name", "email", "upload_id").collect()) == normalise(want)


def test_history_and_live_events_count_once(spark):
    schema = "event_id string, event_type string, user_id string, event_timestamp timestamp"
    def rows(*values):
        return spark.createDataFrame(list(values), schema.replace("event_timestamp timestamp", "t string")).withColumn(
            "event_timestamp", F.to_timestamp("t"))
    history = rows(("a", "view", "u", "2024-03-01 10:00"), ("a", "view", "u", "2024-03-01 10:00"), ("b", "view", None, "2024-03-01 11:00"))
    live = rows(("a", "view", "u", "2024-03-01 10:00"), ("c", None, "w", None), (None, "view", "z", "2024-03-01 10:00"))
    found = events.serving_layer_report(history, live).select(F.dayofmonth("event_day"), "event_type", "events", "users")
    assert normalise(found.collect()) == normalise([(1, "view", 2, 1), (None, None, 1, 1)])


@pytest.fixture()
def history(spark):
    db = fresh_name("history")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_dir(spark, 'history')}'")
    return f"{db}.events"


def test_only_the_latest_load_of_a_day_stays(spark, history):
    def load(day, load_id, *ids):
        lines = spark.createDataFrame([(f'{{"event_id": "{i}"}}',) for i in ids], "line string")
        event_loads.load_event_day(spark, lines, history, day, load_id)
    load("2024-02-01", 1, "a")
    load("2024-02-02", 2, "b", "c")
    load("2024-02-02", 3, "b", "d", "d")
    assert event_loads.remove_reloads(spark, history) == 1
    left = normalise(spark.table(history).select("event_id", "load_id").collect())
    assert left == [("a", 1), ("b", 3), ("d", 3), ("d", 3)]
    assert event_loads.remove_reloads(spark, history) == 0
    assert normalise(spark.table(history).select("event_id", "load_id").collect()) == left


def test_rows_inserted_as_text(spark, history):
    row = ("e", "view", None, "s", "2024-01-01 10:00:00", '{"a": 1}', "x", "1.0", "2024-01-01 10:01:00", 7, "2024-01-01")
    event_loads.declare_history(spark, history)
    values = dict(zip(["event_id", "event_type", "user_id", "session_id", "event_timestamp", "properties_json", "data_source", "schema_version",
                       "processing_timestamp", "load_id", "event_date"], row))
    in_order = [tuple(values[c] for c in spark.table(history).columns)]
    assert event_loads.set_up_history(spark, history, in_order) == 1
    stored = spark.table(history).select(F.hour("event_timestamp"), "properties_json", "load_id", F.col("event_date").cast("string")).collect()
    assert [tuple(r) for r in stored] == [(10, '{"a": 1}', 7, "2024-01-01")]
    values["load_id"] = "many"
    with pytest.raises(Exception, match="can't hold"):
        event_loads.set_up_history(spark, history, [tuple(values[c] for c in spark.table(history).columns)])
    assert spark.table(history).count() == 1
