"""Event message validation, flattening, dead letters and archive loads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import normalise
from tidewater import jobs
from tidewater.operators import events as ev
from tidewater.sources.tables import landed_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def _messages(spark, data_dir):
    return landed_table(spark, data_dir, "site_events")


def _expected(spark, data_dir):
    rows = _messages(spark, data_dir).select("message_id", "payload").collect()
    seen, valid, rejected = set(), [], {}
    for r in rows:
        if r.message_id in seen:
            continue
        seen.add(r.message_id)
        reason, obj = bf.reject_reason(bytes(r.payload))
        if reason:
            rejected[r.message_id] = reason
        else:
            valid.append(bf.flat_event(obj))
    return valid, rejected


def test_valid_messages_flatten_like_the_rules(spark, data_dir):
    valid, _ = _expected(spark, data_dir)
    flat = ev.valid_events(_messages(spark, data_dir).dropDuplicates(["message_id"]), F.current_timestamp())
    got = flat.drop("processing_timestamp").collect()
    assert normalise(got) == normalise(valid)


def test_dead_letter_reasons(spark, data_dir):
    _, rejected = _expected(spark, data_dir)
    got = jobs.event_dead_letters(spark, data_dir).select("message_id", "reason").collect()
    assert dict((r.message_id, r.reason) for r in got) == rejected
    assert len(got) == len(rejected)


def test_stream_and_fan_out_hold_every_valid_message_once(spark, data_dir):
    valid, _ = _expected(spark, data_dir)
    live = jobs.event_speed_layer_stream(spark, data_dir)
    assert normalise(live.drop("processing_timestamp").collect()) == normalise(valid)
    recon = jobs.live_archive_reconciliation(spark, data_dir).collect()[0]
    assert (recon.live_rows, recon.archive_rows, recon.only_in_live, recon.only_in_archive) == (
        len(valid), len(valid), 0, 0)


def test_archive_keeps_nulls_and_processing_date(spark, sf001):
    archived = jobs.event_archive_stream(spark, sf001)
    assert archived.where(F.to_date("processing_timestamp") != F.col("archive_date")).count() == 0
    assert archived.where(F.col("quantity").isNull()).count() > 0


@pytest.mark.parametrize("payload, reason, quantity", [
    (b"{}", None, 1),
    (b'{"properties": {}}', None, 1),
    (b'{"properties": {"quantity": null}}', None, None),
    (b'{"properties": {"quantity": 0}}', None, 0),
    (b'{"price": 5}', None, 1),
    (b'{"properties": null}', "bad_properties", None),
    (b'{"properties": 5}', "bad_properties", None),
    (b"[]", "not_object", None),
    (b"5", "not_object", None),
    (b"null", "not_object", None),
    (b"{bad", "invalid_json", None),
    (b"", "invalid_json", None),
    (b"{'a': 1}", "invalid_json", None),
    (b'{"a": 1} trailing', "invalid_json", None),
    (b'{"a": \xff}', "invalid_utf8", None),
    (b'{"properties": {"price": "12.5"}}', "wrong_type", None),
    (b'{"user_id": 7}', "wrong_type", None),
])
def test_message_cases(spark, payload, reason, quantity):
    # Made-up wire messages covering each validation rule.
    df = spark.createDataFrame([(1, payload)], "message_id bigint, payload binary")
    checked = ev.with_validation(df).collect()[0]
    assert checked.reason == reason
    if reason is None:
        flat = ev.valid_events(df, F.current_timestamp()).collect()[0]
        assert flat.quantity == quantity


def test_message_with_own_processing_time_gets_ours(spark):
    # Made-up message carrying a stale processing time of its own.
    payload = json.dumps({"event_id": "e1", "processing_timestamp": "2000-01-01T00:00:00Z"}).encode()
    df = spark.createDataFrame([(1, payload)], "message_id bigint, payload binary")
    now = dt.datetime(2024, 3, 1, 12, 0, 0)
    flat = ev.valid_events(df, F.lit(now)).collect()[0]
    assert flat.processing_timestamp == now


def _expected_history(spark, data_dir, day):
    rows = landed_table(spark, data_dir, "event_archive").where(F.col("archive_date") == day).collect()
    out = []
    for r in rows:
        try:
            obj = bf.strict_json(r.line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        props = {}
        for k in ev.PROPERTY_KEYS:
            v = obj.get(k)
            if v is not None:
                props[k] = float(v) if k == "price" else v
        out.append((obj.get("event_id"), obj.get("event_type"), obj.get("user_id"), obj.get("session_id"),
                    bf.iso_utc(obj.get("event_timestamp")), props, obj.get("data_source"),
                    obj.get("schema_version"), bf.iso_utc(obj.get("processing_timestamp")),
                    dt.date.fromisoformat(day), 2024030501))
    return out


def test_event_day_load_matches_rules(spark, data_dir):
    want = _expected_history(spark, data_dir, "2024-03-05")
    got = jobs.event_day_load(spark, data_dir).collect()
    got = [tuple(r[:5]) + (json.loads(r.properties_json),) + tuple(r[6:]) for r in got]
    key = lambda t: json.dumps([str(x) for x in t])
    assert sorted(got, key=key) == sorted(want, key=key)
    for r in jobs.event_day_load(spark, data_dir).select("properties_json").collect():
        keys = list(json.loads(r.properties_json))
        assert keys == [k for k in ev.PROPERTY_KEYS if k in keys]


def test_missing_day_loads_nothing(spark, sf001):
    assert jobs.event_day_load(spark, sf001, day="1999-01-01", load_id=1999010101).count() == 0


def test_recent_event_metrics_against_rules(spark, sf001):
    valid, _ = _expected(spark, sf001)
    since = dt.datetime(2024, 3, 31, 11, 0, 0)
    groups: dict = {}
    for row in valid:
        if row[4] is not None and row[4] > since:
            n, prices = groups.get(row[1], (0, []))
            groups[row[1]] = (n + 1, prices + ([row[8]] if row[8] is not None else []))
    want = [(k, n, (sum(p) / len(p)) if p else None) for k, (n, p) in groups.items()]
    want.sort(key=lambda t: (-t[1], t[0] is not None, t[0] or ""))
    got = jobs.recent_event_metrics(spark, sf001).collect()
    assert normalise(got, ordered=True) == normalise(want, ordered=True)


def test_reconcile_counts_multiset_differences(spark):
    # Made-up flat rows: one repeated on the left, one changed on the right.
    cols = ", ".join(f"{c} {t}" for c, t in ev.FLAT_COLUMNS)
    base = ("e1", "view", "u1", "s1", dt.datetime(2024, 3, 1, 0, 0, 0, 123456), dt.datetime(2024, 3, 1, 1),
            "web", "2.1", "p", 1.5, 1, "DE", "mobile", "/p", None)
    other = base[:9] + (2.5,) + base[10:]
    left = spark.createDataFrame([base, base, other], cols)
    right = spark.createDataFrame([base, base[:4] + (dt.datetime(2024, 3, 1, 0, 0, 0, 123457),) + base[5:]], cols)
    r = ev.reconcile(left, right).collect()[0]
    assert (r.live_rows, r.archive_rows, r.only_in_live, r.only_in_archive) == (3, 2, 2, 1)
