"""The event platform end to end: stream, archive, daily load and report.

The speed layer and the archive are fed by one fan-out stream; the batch
layer loads one archived day into the event history and reports on the
whole history. The two layers are queried separately, never merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import activity
from tidewater.plans.event_loads import load_event_day
from tidewater.streaming import events as event_streams
from tidewater.streaming.common import run_until_caught_up


def run_lambda(spark: SparkSession, messages: DataFrame, root: str, history_table: str,
               day: dt.date | None = None) -> DataFrame:
    """Fan the message stream out, load ``day``'s archive (default: the latest day archived)
    into ``history_table`` and return the activity report over the history."""
    run_until_caught_up(event_streams.start_fan_out(
        messages, f"{root}/live", f"{root}/archive", f"{root}/dead_letters", f"{root}/checkpoint"))
    day = day or event_streams.read_archive(spark, f"{root}/archive").agg(F.max("archive_date")).first()[0]
    lines = event_streams.read_archive_lines(spark, f"{root}/archive", day.isoformat())
    load_id = int(day.strftime("%Y%m%d")) * 100 + 1
    load_event_day(spark, lines, history_table, day.isoformat(), load_id)
    return activity.activity_report(spark.table(history_table))
