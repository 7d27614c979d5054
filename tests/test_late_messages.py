"""Streams keep every message, whatever the order, layout or time zone."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tidewater import jobs
from tidewater.operators import actions
from tidewater.operators import events as ev
from tidewater.plans import event_loads
from tidewater.session import fresh_dir, fresh_name
from tidewater.sources.tables import landed_stream, landed_table
from tidewater.streaming import events as streams
from tidewater.streaming.common import run_until_caught_up


@pytest.fixture(scope="module")
def newest_first(spark, sf001):
    """Site events as a folder of part files, the newer half landing first."""
    folder = fresh_dir(spark, "newest_first")
    messages = landed_table(spark, sf001, "site_events")
    middle = messages.approxQuantile("message_id", [0.5], 0.0)[0]
    messages.where(F.col("message_id") > middle).coalesce(1).write.parquet(f"{folder}/site_events.parquet")
    messages.where(F.col("message_id") <= middle).repartition(2).write.mode("append").parquet(f"{folder}/site_events.parquet")
    return folder


@pytest.mark.parametrize("keep_ids_for", [None, "1 hour"])
def test_late_messages_are_stored_once(spark, newest_first, keep_ids_for):
    root = fresh_dir(spark, "late")
    stream = landed_stream(spark, newest_first, "site_events", max_files=1)
    run_until_caught_up(streams.start_fan_out(stream, f"{root}/live", f"{root}/archive", f"{root}/dead", f"{root}/checkpoint",
                                              keep_ids_for=keep_ids_for))
    once = landed_table(spark, newest_first, "site_events").dropDuplicates(["message_id"])
    live = streams.read_live(spark, f"{root}/live")
    assert normalise(live.drop("processing_timestamp").collect()) == normalise(
        ev.valid_events(once, F.current_timestamp()).drop("processing_timestamp").collect())
    assert normalise(streams.read_archive(spark, f"{root}/archive").select(*ev.FLAT_NAMES).collect()) == normalise(live.collect())
    assert normalise(spark.read.parquet(f"{root}/dead").select("message_id", "payload", "reason").collect()) == normalise(
        ev.dead_letters(once).collect())


def test_archive_keeps_nulls_and_retries_replace_their_folder(spark, sf001):
    root = fresh_dir(spark, "archive_retry")
    flat = ev.valid_events(landed_table(spark, sf001, "site_events").limit(40), F.timestamp_micros(F.lit(1_709_337_599_000_000)))
    for _ in range(2):
        streams.write_archive_batch(flat, root, 3)
    lines = streams.read_archive_lines(spark, root, "2024-03-01").collect()
    assert len(lines) == flat.count()
    assert all("/archive_date=2024-03-01/batch_id=3/" in r["file_name"] for r in lines)
    assert all(f'"{name}":' in r["line"] for r in lines for name in ev.FLAT_NAMES)


def test_replacing_a_day_by_rows_and_by_none(spark):
    db = fresh_name("replace_day")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_dir(spark, 'replace_day')}'")
    table = f"{db}.history"
    def lines(*ids):
        return spark.createDataFrame([(f'{{"event_id": "{i}", "price": 1132.0}}',) for i in ids], "line string")
    event_loads.load_event_day(spark, lines("a", "b"), table, "2024-03-01", 1)
    event_loads.load_event_day(spark, lines("c"), table, "2024-03-02", 2)
    event_loads.load_event_day(spark, lines("d"), table, "2024-03-01", 3, mode="replace")
    assert {tuple(r) for r in spark.table(table).select("event_id", "properties_json").collect()} == {
        ("c", '{"price":1132}'), ("d", '{"price":1132}')}
    event_loads.load_event_day(spark, lines(), table, "2024-03-01", 4, mode="replace")
    assert [r["event_id"] for r in spark.table(table).collect()] == ["c"]


def test_text_around_an_object(spark):
    """Made-up payloads: one object, and text that only looks like one."""
    texts = {'{"event_id":"a"}\n': None, "{}{}": "invalid_json", "{} }": "invalid_json", "5 x": "invalid_json", "5": "not_object",
             "null": "not_object", "": "invalid_json", '{},"#end"': "invalid_json", "{'a':1}": "invalid_json"}
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "message_id long, payload binary")
    assert [r["reason"] for r in ev.check_messages(rows).orderBy("message_id").collect()] == list(texts.values())
    for text in ("", "{'user_id': 1}", '{"user_id": 1} x', "[1]"):
        bad = spark.createDataFrame([(text,)], "payload string")
        with pytest.raises(Exception, match="not one JSON object"):
            actions.parse_actions(bad).collect()


def test_event_times_need_a_date_a_time_and_an_offset(spark):
    times = {"2024-03-01T10:00:00Z": 10, "2024-03-01T10:00:00.5+01:00": 9, "2024": None, "12:30": None, "2024-03-01T10:00:00": None}
    rows = spark.createDataFrame([(i, f'{{"event_timestamp":"{t}"}}'.encode()) for i, t in enumerate(times)], "message_id long, payload binary")
    found = ev.valid_events(rows, F.current_timestamp(), keep=("message_id",)).orderBy("message_id").select(F.hour("event_timestamp"))
    assert [r[0] for r in found.collect()] == list(times.values())


ELSEWHERE = """
import sys
from pyspark.sql import SparkSession
from tidewater import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate())
print("FOUND", [tuple(r)[:2] for r in jobs.recent_event_metrics(spark, sys.argv[1]).collect()])
"""


def test_the_driver_may_run_in_any_time_zone(spark, sf001, tmp_path):
    want = [tuple(r)[:2] for r in jobs.recent_event_metrics(spark, sf001, dt.datetime(2024, 3, 31, 12, tzinfo=dt.timezone.utc)).collect()]
    ran = subprocess.run([sys.executable, "-c", ELSEWHERE, sf001, str(tmp_path)], env=os.environ | {"TZ": "America/New_York"},
                         capture_output=True, text=True, timeout=300)
    assert f"FOUND {want}" in ran.stdout, ran.stderr[-2000:]
