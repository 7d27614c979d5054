"""Reports over the event history: counts, per-user and per-session statistics.

All ids compare as exact text and a NULL id is one group of its own. Every
report is an aggregation that Spark combines partially within each task
before shuffling, so a user or session holding a large share of the events
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import utc_literal


#: 2**14 registers estimate a number of users within 1 % (standard error).
SKETCH_SIZE = 14


def daily_users(events: DataFrame) -> DataFrame:
    """Per ``event_date`` a sketch of its users, which can be merged with those of other days."""
    return events.groupBy("event_date").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))


def trailing_ranges(days: DataFrame, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For every ``event_date`` the ranges of so many days that end with it: ``first_day, last_day``."""
    length = F.explode(F.array(*map(F.lit, lengths)))
    return (days.select("event_date").distinct().where("event_date is not null").select(F.col("event_date").alias("last_day"), length.alias("n"))
            .select(F.date_sub("last_day", F.col("n") - 1).alias("first_day"), "last_day"))


def active_users(ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Estimated users of each range of days, from the sketches of ``daily_users``: ``first_day, last_day, approx_users``."""
    days = ranges.distinct().withColumn("event_date", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(daily, "event_date", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("long").alias("approx_users"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_with_null(col: str) -> Column:
    """Distinct values of a column, where NULL counts as one value."""
    return F.count_distinct(F.struct(F.col(col)))


def distinct_counts(df: DataFrame, cols: list[str] | tuple[str, ...] = ("user_id", "session_id")) -> DataFrame:
    """One row: ``unique_<col>`` per column, where NULL counts as one value."""
    return df.agg(*[distinct_with_null(c).alias(f"unique_{c}") for c in cols])


def event_type_counts(events: DataFrame) -> DataFrame:
    """``event_type, count``, most frequent first, ties by type."""
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("event_type").asc_nulls_first()))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """``event_date, events_per_day``, by date."""
    return (events.groupBy("event_date").agg(F.count(F.lit(1)).alias("events_per_day"))
            .orderBy(F.col("event_date").asc_nulls_first()))


def partition_counts(df: DataFrame, partition_cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows per partition value, NULL included, as ``row_count``."""
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("row_count"))


def events_per_user(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"))


def events_per_session(events: DataFrame) -> DataFrame:
    return events.groupBy("session_id").agg(F.count(F.lit(1)).alias("events_in_session"))


def top_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most events; ties by id, NULL first.

    Sort plus limit runs as a per-task top-k followed by one small merge.
    """
    return events_per_user(events).orderBy(
        F.col("total_events").desc(), F.col("user_id").asc_nulls_first()).limit(k)


def top_sessions(events: DataFrame, k: int = 10) -> DataFrame:
    """The k sessions with the most events (by count, not duration)."""
    return events_per_session(events).orderBy(
        F.col("events_in_session").desc(), F.col("session_id").asc_nulls_first()).limit(k)


def user_activity_summary(per_user: DataFrame) -> DataFrame:
    return per_user.agg(
        F.avg("total_events").alias("avg_events_per_user"),
        F.max("total_events").alias("max_events_per_user"),
        F.min("total_events").alias("min_events_per_user"))


def session_summary(per_session: DataFrame) -> DataFrame:
    return per_session.agg(
        F.avg("events_in_session").alias("avg_events_per_session"),
        F.max("events_in_session").alias("max_events_per_session"),
        F.min("events_in_session").alias("min_events_per_session"))


def activity_report(events: DataFrame) -> DataFrame:
    """One row of basic, user and session statistics.

    Users and sessions are counted in one scan with grouping sets: each row
    feeds a per-user and a per-session group, and a second aggregation
    summarises both group sizes. No join is needed to combine them.
    """
    per_key = events.groupingSets([["user_id"], ["session_id"]], "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
    by_user = F.col("g") == 1  # session_id rolled up: a user group
    by_session = F.col("g") == 2
    return per_key.agg(
        F.coalesce(F.sum(F.when(by_user, F.col("n"))), F.lit(0)).cast("bigint").alias("total_events"),
        F.count(F.when(by_user, 1)).alias("unique_users"),
        F.count(F.when(by_session, 1)).alias("unique_sessions"),
        F.avg(F.when(by_user, F.col("n"))).alias("avg_events_per_user"),
        F.max(F.when(by_user, F.col("n"))).cast("bigint").alias("max_events_per_user"),
        F.min(F.when(by_user, F.col("n"))).cast("bigint").alias("min_events_per_user"),
        F.avg(F.when(by_session, F.col("n"))).alias("avg_events_per_session"),
        F.max(F.when(by_session, F.col("n"))).cast("bigint").alias("max_events_per_session"),
        F.min(F.when(by_session, F.col("n"))).cast("bigint").alias("min_events_per_session"),
    )


def activity_statistics(events: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The activity report as named DataFrames, each computed when it is used."""
    per_user = events_per_user(events)
    per_session = events_per_session(events)
    return {
        "row_count": row_count(events),
        "distinct_counts": distinct_counts(events),
        "event_type_counts": event_type_counts(events),
        "daily_event_counts": daily_event_counts(events),
        "events_per_user": per_user,
        "user_activity_summary": user_activity_summary(per_user),
        "top_users": top_users(events, k),
        "events_per_session": per_session,
        "session_summary": session_summary(per_session),
        "top_sessions": top_sessions(events, k),
    }


def trailing_interval(df: DataFrame, ts_col: str, interval: str, now) -> DataFrame:
    """Rows with ``ts > now - interval``: strict, and with no upper bound."""
    return df.where(F.col(ts_col) > utc_literal(now) - F.expr(f"INTERVAL {interval}"))


def session_durations(events: DataFrame) -> DataFrame:
    """Per supplied session id: events, first and last event time, and the span in seconds.

    NULL times are skipped; a session without any time has NULL span.
    """
    agg = events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"))
    span = F.unix_micros(F.col("last_event")) - F.unix_micros(F.col("first_event"))
    return agg.withColumn("duration_seconds", span / F.lit(1_000_000.0))


def preview(df: DataFrame, n: int = 10, order_by: list[Column] | None = None) -> DataFrame:
    """The first n rows in the given order (any n rows without one)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def earliest_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The earliest n events: by time (NULL first), then event id, then load."""
    return preview(events, n, [F.col("event_timestamp").asc_nulls_first(),
                               F.col("event_id").asc_nulls_first(), F.col("load_id").asc_nulls_first()])


def late_event_counts(events: DataFrame) -> DataFrame:
    """Per history partition: rows, rows dated on an earlier UTC day, and the share."""
    late = F.to_date(F.col("event_timestamp")) < F.col("event_date")
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(late).alias("late_events"),
    ).withColumn("late_share", F.col("late_events") / F.col("total_events"))


def approx_daily_unique_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL users per event date (HyperLogLog++).

    Each task keeps one fixed-size sketch per date, so memory and shuffle do
    not grow with the number of users. ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))


def approx_events_per_user_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per user.

    The rank error is at most ``1/accuracy`` of the number of users.
    """
    per_user = events_per_user(events)
    q = F.percentile_approx("total_events", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


# DuckDB statements over ``event_history`` that state what the reports return.
EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, COUNT(*) AS count FROM event_history GROUP BY event_type
ORDER BY count DESC, event_type ASC NULLS FIRST
"""
DAILY_EVENT_COUNTS_SQL = """
SELECT event_date, COUNT(*) AS events_per_day FROM event_history GROUP BY event_date ORDER BY event_date NULLS FIRST
"""
EVENTS_PER_USER_SQL = "SELECT user_id, COUNT(*) AS total_events FROM event_history GROUP BY user_id"
EVENTS_PER_SESSION_SQL = "SELECT session_id, COUNT(*) AS events_in_session FROM event_history GROUP BY session_id"
TOP_USERS_SQL = f"SELECT * FROM ({EVENTS_PER_USER_SQL}) ORDER BY total_events DESC, user_id ASC NULLS FIRST LIMIT 10"
TOP_SESSIONS_SQL = (f"SELECT * FROM ({EVENTS_PER_SESSION_SQL}) "
                    "ORDER BY events_in_session DESC, session_id ASC NULLS FIRST LIMIT 10")
EARLIEST_EVENTS_SQL = """
SELECT * FROM event_history
ORDER BY event_timestamp ASC NULLS FIRST, event_id ASC NULLS FIRST, load_id ASC NULLS FIRST LIMIT 10
"""
PARTITION_COUNTS_SQL = "SELECT event_date, COUNT(*) AS row_count FROM event_history GROUP BY event_date"
ACTIVITY_REPORT_SQL = f"""
WITH u AS ({EVENTS_PER_USER_SQL}), s AS ({EVENTS_PER_SESSION_SQL})
SELECT (SELECT COUNT(*) FROM event_history) AS total_events,
       (SELECT COUNT(*) FROM u) AS unique_users, (SELECT COUNT(*) FROM s) AS unique_sessions,
       (SELECT AVG(total_events) FROM u) AS avg_events_per_user,
       (SELECT MAX(total_events) FROM u) AS max_events_per_user,
       (SELECT MIN(total_events) FROM u) AS min_events_per_user,
       (SELECT AVG(events_in_session) FROM s) AS avg_events_per_session,
       (SELECT MAX(events_in_session) FROM s) AS max_events_per_session,
       (SELECT MIN(events_in_session) FROM s) AS min_events_per_session
"""
SESSION_DURATIONS_SQL = """
SELECT session_id, COUNT(*) AS events, MIN(event_timestamp) AS first_event, MAX(event_timestamp) AS last_event,
       (epoch_us(MAX(event_timestamp)) - epoch_us(MIN(event_timestamp))) / 1000000.0 AS duration_seconds
FROM event_history GROUP BY session_id
"""
LATE_EVENT_COUNTS_SQL = """
SELECT event_date, COUNT(*) AS total_events,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', event_timestamp) AS DATE) < event_date) AS late_events,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', event_timestamp) AS DATE) < event_date) / COUNT(*) AS late_share
FROM event_history GROUP BY event_date
"""
