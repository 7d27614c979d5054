"""Weather observations from landed service responses.

A response is accepted when its HTTP status is 2xx, its body is one JSON
object, and ``body.current_weather`` holds numeric ``temperature`` and
``windspeed`` and a ``time`` text ``yyyy-MM-ddTHH:mm`` (optionally with
``:ss``), read as UTC. Zero and negative readings are valid. Rejected
responses carry the first reason that applies: ``http_error``,
``bad_body`` or ``missing_field``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.parsing import observation_time
from tidewater.functions.rows import select_where

OBSERVATION_COLUMNS = (
    ("response_id", "bigint"), ("location_id", "bigint"), ("temperature", "double"),
    ("windspeed", "double"), ("recorded_at", "timestamp"), ("fetched_at", "timestamp"),
)


def with_observation(responses: DataFrame) -> DataFrame:
    """Add the extracted fields and ``reason`` (NULL when accepted).

    The body is parsed once per row, in a projection of its own.
    """
    parsed = J.with_json(responses, F.col("body"), "_body").withColumn("_kind", J.variant_type(F.col("_body")))
    body = F.col("_body")
    cw = "$.current_weather"
    numeric_temp = J.is_number(body, f"{cw}.temperature")
    numeric_wind = J.is_number(body, f"{cw}.windspeed")
    temperature = F.when(numeric_temp, J.get(body, f"{cw}.temperature", "double"))
    windspeed = F.when(numeric_wind, J.get(body, f"{cw}.windspeed", "double"))
    time_text = F.when(J.field_type(body, f"{cw}.time") == "STRING", J.get(body, f"{cw}.time", "string"))
    fields = parsed.select("*", temperature.alias("temperature"), windspeed.alias("windspeed"),
                           observation_time(time_text).alias("recorded_at"),
                           J.field_type(body, cw).startswith("OBJECT").alias("_has_current"))
    is_object = F.col("_kind").startswith("OBJECT")
    complete = (F.col("_has_current") & F.col("temperature").isNotNull() & F.col("windspeed").isNotNull()
                & F.col("recorded_at").isNotNull())
    reason = (F.when(~F.col("http_status").between(200, 299) | F.col("http_status").isNull(), F.lit("http_error"))
              .when(F.col("_body").isNull() | ~is_object, F.lit("bad_body"))
              .when(~complete, F.lit("missing_field")))
    return fields.withColumn("reason", reason).drop("_body", "_kind", "_has_current")


def extract_observations_from(checked: DataFrame) -> DataFrame:
    """Observations of responses already passed through ``with_observation``."""
    return select_where(checked, F.col("reason").isNull(), [F.col(c) for c, _ in OBSERVATION_COLUMNS])


def rejections_from(checked: DataFrame) -> DataFrame:
    """``response_id, reason`` of responses already passed through ``with_observation``."""
    return select_where(checked, F.col("reason").isNotNull(), [F.col("response_id"), F.col("reason")])


def extract_observations(responses: DataFrame) -> DataFrame:
    """Accepted responses as observations; repeated observation times stay."""
    return extract_observations_from(with_observation(responses))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """``response_id, reason`` of each response that gives no observation."""
    return rejections_from(with_observation(responses))


def latest_by_location(observations: DataFrame) -> DataFrame:
    """The latest observation of each location (by observation time, then fetch, then id).

    One grouped aggregate: each task keeps its latest row per location
    before the shuffle, so a busy location costs one row per task.
    """
    order = F.struct("recorded_at", "fetched_at", "response_id")
    latest = observations.groupBy("location_id").agg(F.max_by(F.struct(*[c for c, _ in OBSERVATION_COLUMNS]), order).alias("o"))
    return latest.select(*[F.col(f"o.{c}").alias(c) for c, _ in OBSERVATION_COLUMNS])


def daily_summary(observations: DataFrame) -> DataFrame:
    """Per location and UTC day of observation: count, temperatures and highest wind.

    Responses of a location with the same time are one observation, with the
    values fetched last.
    """
    once = observations.groupBy("location_id", "recorded_at").agg(
        F.max_by(F.struct("temperature", "windspeed"), F.struct("fetched_at", "response_id")).alias("last"))
    return once.groupBy("location_id", F.to_date("recorded_at").alias("day")).agg(
        F.count("*").alias("observations"), F.min("last.temperature").alias("min_temperature"),
        F.max("last.temperature").alias("max_temperature"), F.avg("last.temperature").alias("avg_temperature"),
        F.max("last.windspeed").alias("max_windspeed"))
