"""Sessions, views before orders, funnels and active users, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tidewater import jobs
from tidewater.operators import activity, events, journeys
from tidewater.plans import event_loads
from tidewater.session import fresh_dir
from tidewater.sinks.keyed import KeyedTable
from tidewater.sources.tables import landed_stream, landed_table
from tidewater.streaming import ingest
from tidewater.streaming.common import run_until_caught_up

START = dt.datetime(2024, 3, 1, 9, tzinfo=dt.timezone.utc)
TYPES = ["product_view", "cart_add", "order_placed", "other"]


@pytest.fixture(scope="module")
def rows():
    """Made-up events; many stand exactly half an hour or a day apart."""
    rng = random.Random(3)
    out = []
    for n in range(500):
        at = START + dt.timedelta(minutes=15 * int(400 * rng.random() ** 2), microseconds=rng.choice([0, 0, 1]))
        out.append((n, rng.choice(TYPES), rng.choice(["u", "u", "v", "w", "x", "", None]), rng.choice([at, at, at, None]) if n % 9 == 0 else at, f"p{n % 5}"))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "message_id long, event_type string, user_id string, event_timestamp timestamp, product string")


def sessions_of(pairs, gap=dt.timedelta(minutes=30)):
    out = []
    for user, group in itertools.groupby(sorted(p for p in pairs if None not in p), key=lambda p: p[0]):
        for _, at in group:
            if out and out[-1][0] == user and at - out[-1][2] <= gap:
                out[-1][2:] = [at, out[-1][3] + 1]
            else:
                out.append([user, at, at, 1])
    return out


def plain(df, *times):
    """Rows with times as microseconds, so that no time zone plays a part."""
    return normalise(df.withColumns({t: F.unix_micros(t) for t in times}).collect())


def micros(at):
    return None if at is None else (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_sessions_in_any_order(spark, rows, frame):
    want = normalise((u, micros(a), micros(b), n) for u, a, b, n in sessions_of([(r[2], r[3]) for r in rows]))
    assert plain(journeys.inactivity_sessions(frame), "session_start", "session_end") == want
    for seed in (1, 2):
        table = KeyedTable(spark, fresh_dir(spark, "sessions"), journeys.SESSION_COLUMNS, ["user_id"], parts=3)
        for batch_id, batch in enumerate(frame.randomSplit([1.0] * 3, seed)):
            table.update(journeys.inactivity_sessions(batch), batch_id, lambda found: journeys.merged_sessions(found, ["user_id"], 30))
        assert plain(table.read(), "session_start", "session_end") == want


def test_streamed_sessions_with_late_messages(spark, sf001):
    folder, root = fresh_dir(spark, "late_events"), fresh_dir(spark, "sessions")
    messages = landed_table(spark, sf001, "site_events")
    messages.where("message_id % 2 = 0").coalesce(1).write.parquet(f"{folder}/site_events.parquet")
    messages.where("message_id % 2 = 1").coalesce(1).write.mode("append").parquet(f"{folder}/site_events.parquet")
    table = KeyedTable(spark, f"{root}/sessions", journeys.SESSION_COLUMNS, ["user_id"])
    run_until_caught_up(ingest.start_session_updates(landed_stream(spark, folder, "site_events", max_files=1), table, f"{root}/checkpoint"))
    valid = events.valid_events(messages.dropDuplicates(["message_id"]), F.current_timestamp()).select("user_id", F.unix_micros("event_timestamp")).collect()
    found = sessions_of([(u, None if t is None else dt.timedelta(microseconds=t)) for u, t in valid])
    want = normalise((u, a // dt.timedelta(microseconds=1), b // dt.timedelta(microseconds=1), n) for u, a, b, n in found)
    assert plain(table.read(), "session_start", "session_end") == want


def test_views_before_orders(rows, frame):
    want = []
    for order, kind, user, at, product in rows:
        if kind == "order_placed":
            views = [(v, t, p) for v, k, u, t, p in rows
                     if k == "product_view" and None not in (user, at, t) and u == user and dt.timedelta(0) <= at - t <= dt.timedelta(minutes=30)]
            want += [(order, user, micros(at), product, v, micros(t), p) for v, t, p in views or [(None, None, None)]]
    assert plain(journeys.preceding_views(frame), "ordered_at", "viewed_at") == normalise(want)


@pytest.mark.parametrize("steps", [tuple(TYPES[:3]), ("cart_add", "cart_add"), ("other", "none", "other")])
@pytest.mark.parametrize("hours", [1, 24])
def test_funnel_tries_every_way(rows, frame, steps, hours):
    users = [set() for _ in steps]

    def follow(user, own, n, first, last):
        users[n].add(user)
        if n + 1 < len(steps):
            for kind, at in own:
                if kind == steps[n + 1] and at > last and at - first <= dt.timedelta(hours=hours):
                    follow(user, own, n + 1, first, at)
                    if user in users[-1]:
                        return

    for user in {r[2] for r in rows} - {None}:
        own = [(k, t) for _, k, u, t, _ in rows if u == user and t is not None]
        for kind, at in own:
            if kind == steps[0]:
                follow(user, own, 0, at, at)
    got = journeys.funnel(frame.union(frame), steps, hours).collect()
    assert [tuple(r) for r in got] == [(n + 1, step, len(u)) for n, (step, u) in enumerate(zip(steps, users))]


def test_funnel_and_views_of_empty_tables(frame):
    assert [r["users"] for r in journeys.funnel(frame.limit(0)).collect()] == [0, 0, 0]
    assert journeys.preceding_views(frame.limit(0)).count() == 0


def test_jobs_over_landed_tables(spark, sf001):
    found = jobs.order_preceding_views(spark, sf001)
    orders = events.valid_events(landed_table(spark, sf001, "site_events").dropDuplicates(["message_id"]), F.current_timestamp()).where("event_type = 'order_placed'")
    assert found.select("order_id").distinct().count() == orders.count()
    users = [r["users"] for r in jobs.event_funnel(spark, sf001).collect()]
    assert users == sorted(users, reverse=True) and users[0] > 0


def test_active_users_of_any_range(spark, sf001):
    history = landed_table(spark, sf001, "event_history").select("event_date", "user_id").distinct().collect()
    got = jobs.event_active_users_by_range(spark, sf001).collect()
    days = {r["event_date"] for r in history}
    assert len(got) == 3 * len(days)
    for r in got:
        exact = len({h["user_id"] for h in history if r["first_day"] <= h["event_date"] <= r["last_day"]} - {None})
        assert r["approx_users"] == pytest.approx(exact, rel=0.05)
    nobody = [(dt.date(2030, 1, 1), dt.date(2030, 1, 9))]
    assert [r["approx_users"] for r in jobs.event_active_users_by_range(spark, sf001, nobody).collect()] == [0]


def test_a_day_loaded_again_renews_its_own_summary(spark):
    root = fresh_dir(spark, "daily_users")
    def load(*rows):
        return event_loads.renew_daily_users(spark.createDataFrame(list(rows), "day string, user_id string").select(F.to_date("day").alias("event_date"), "user_id"), root)
    load(("2024-02-01", "a"), ("2024-02-01", "b"), ("2024-02-02", "a"))
    daily = load(("2024-02-02", "c"), ("2024-02-02", "d"), ("2024-02-02", None), ("2024-02-02", "d"))
    days = [(dt.date(2024, 2, 1), dt.date(2024, 2, d)) for d in (1, 2)]
    got = activity.active_users(spark.createDataFrame(days, "first_day date, last_day date"), daily).orderBy("last_day").collect()
    assert [r["approx_users"] for r in got] == [2, 4]
