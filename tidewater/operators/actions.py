"""User-action messages: JSON objects with a user, an action and a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

ACTION_SCHEMA = "user_id BIGINT, action STRING, timestamp DOUBLE"
USER_COUNTS = "hour_start timestamp, action string, user_id long, actions long"
HOURLY_COUNTS = "hour_start timestamp, action string, actions long, users long"


def parse_actions(messages: DataFrame, payload_col: str = "payload", fail_on_bad_json: bool = True) -> DataFrame:
    """``user_id, action, timestamp`` from each JSON payload.

    A missing or null key gives NULL and extra keys are dropped; text is
    kept exactly as sent. Malformed JSON stops the job unless
    ``fail_on_bad_json`` is false, in which case its fields are NULL.
    """
    text = F.col(payload_col).cast("string")
    checked = J.with_json(messages.select(text.alias("text")), F.col("text"), "json")
    malformed = F.raise_error(F.lit("an action message is not one JSON object")) if fail_on_bad_json else F.lit(None)
    proper = F.when(F.coalesce(J.variant_type(F.col("json")).startswith("OBJECT"), F.lit(False)), F.col("text"))
    parsed = F.from_json(F.coalesce(proper, malformed.cast("string")), ACTION_SCHEMA, {"mode": "FAILFAST" if fail_on_bad_json else "PERMISSIVE"})
    return checked.select(parsed.alias("a")).select("a.user_id", "a.action", "a.timestamp")


def counts_by_user(actions: DataFrame) -> DataFrame:
    """Actions per UTC hour, action and user; those without a time are left out. These counts can be added up."""
    hour = F.date_trunc("hour", F.timestamp_seconds("timestamp"))
    return (actions.where("timestamp is not null").groupBy(hour.alias("hour_start"), "action", "user_id")
            .agg(F.count("*").alias("actions")))


def added_up(by_user: DataFrame) -> DataFrame:
    """One row per hour, action and user from any number of ``counts_by_user``."""
    return by_user.groupBy("hour_start", "action", "user_id").agg(F.sum("actions").alias("actions"))


def hourly_counts(by_user: DataFrame) -> DataFrame:
    """Actions and different users per hour and action, from any number of ``counts_by_user``."""
    return by_user.groupBy("hour_start", "action").agg(F.sum("actions").alias("actions"), F.count_distinct("user_id").alias("users"))
