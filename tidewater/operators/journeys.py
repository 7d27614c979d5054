"""What users do one after the other: sessions, orders and the views before them, funnels.

One user may have a large share of all events. Each operator therefore first
deals a user's events to spans of time, so that no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_COLUMNS = "user_id string, session_start timestamp, session_end timestamp, events long"


def merged_sessions(sessions: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Sessions of the same ``keys`` joined where at most ``gap_minutes`` lie between them.

    A single event is a session too. Joining sessions gives the same as
    finding them in all their events, so they can be joined in any order.
    """
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > reach + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    numbered = sessions.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(in_order))
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"))
            .drop("_session"))


def inactivity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of ``user_id, event_timestamp`` rows, which end after ``gap_minutes`` without an event.

    Events without a user or a time are left out. Each hour's events are joined
    first, so that a user is a few rows per hour from there on.
    """
    at = F.col("event_timestamp")
    single = (events.where("user_id is not null and event_timestamp is not null")
              .select("user_id", at.alias("session_start"), at.alias("session_end"), F.lit(1).cast("long").alias("events"), F.date_trunc("hour", at).alias("_hour")))
    return merged_sessions(merged_sessions(single, ["user_id", "_hour"], gap_minutes).drop("_hour"), ["user_id"], gap_minutes)


def _span(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def preceding_views(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Each ``order_placed`` event with its user's ``product_view`` events of the ``minutes`` before.

    Reads ``message_id, event_type, user_id, event_timestamp, product``, one row
    per message. An order without such a view is one row without a view. Orders
    and views meet by user and span of time: an order looks into its own span and
    the one before.
    """
    def of_type(event_type: str, prefix: str, time: str) -> DataFrame:
        return events.where(F.col("event_type") == event_type).select(
            F.col("message_id").alias(f"{prefix}_id"), "user_id", F.col("event_timestamp").alias(time), F.col("product").alias(f"{time[:-3]}_product"))

    orders, views = of_type("order_placed", "order", "ordered_at"), of_type("product_view", "view", "viewed_at")
    span = _span(F.col("ordered_at"), minutes * 60)
    looking = orders.select("order_id", "user_id", "ordered_at", F.explode(F.array(span - 1, span)).alias("span"))
    within = F.col("viewed_at").between(F.col("ordered_at") - F.make_dt_interval(mins=F.lit(minutes)), F.col("ordered_at"))
    found = (looking.join(views.withColumn("span", _span(F.col("viewed_at"), minutes * 60)), ["user_id", "span"]).where(within)
             .select("order_id", "view_id", "viewed_at", "viewed_product"))
    return orders.join(found, "order_id", "left")


def funnel(events: DataFrame, steps: Sequence[str] = ("product_view", "cart_add", "order_placed"), hours: int = 24) -> DataFrame:
    """Users who do all ``steps`` up to each one, in this order and within ``hours``: ``step, event_type, users``.

    Reads ``event_type, user_id, event_timestamp``; rows without a user or a time
    are left out. Each step is later than the one before, and other events may
    lie between. For every event it is enough to know the latest first step that
    leads to it. A user's events are gone through in spans of twice ``hours``
    that overlap by half, and any way through the funnel lies within one.
    """
    width = hours * 3600
    span = _span(F.col("event_timestamp"), width)
    rows = (events.where(F.col("event_type").isin(*steps) & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("user_id", "event_type", F.unix_micros("event_timestamp").alias("at"), F.explode(F.array(span - 1, span)).alias("span")))
    earlier = Window.partitionBy("user_id", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start_1", F.when(F.col("event_type") == steps[0], F.col("at")))
    for n, event_type in enumerate(steps[1:], 2):
        rows = rows.withColumn("_start", F.max(f"start_{n - 1}").over(earlier))
        in_time = (F.col("event_type") == event_type) & (F.col("at") - F.col("_start") <= width * 1_000_000)
        rows = rows.withColumn(f"start_{n}", F.when(in_time, F.col("_start")))
    numbers = range(1, len(steps) + 1)
    reached = reduce(lambda best, n: F.when(F.col(f"start_{n}").isNotNull(), n).otherwise(best), numbers, F.lit(0))
    users = rows.groupBy("user_id").agg(F.max(reached).alias("reached"))
    counts = users.agg(*[F.count_if(F.col("reached") >= n).alias(f"users_{n}") for n in numbers])
    lines = [F.struct(F.lit(n).alias("step"), F.lit(steps[n - 1]).alias("event_type"), F.col(f"users_{n}").alias("users")) for n in numbers]
    return counts.select(F.inline(F.array(*lines)))
