"""Contacts, weather and action ingestion against the rules."""

from __future__ import annotations

import pytest

from tests import bruteforce as bf
from tests.conftest import normalise
from tidewater import jobs
from tidewater.sources.tables import landed_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_contact_ingest_and_failures(spark, data_dir):
    uploads = landed_table(spark, data_dir, "contact_uploads").collect()
    want_rows, want_failed = [], []
    for u in uploads:
        ok, rows, bad = bf.contact_rows(u.content)
        want_rows += [(u.upload_id, *r) for r in rows]
        if not ok:
            want_failed.append((u.upload_id, u.file_path, bad))
    assert normalise(jobs.contact_file_ingest(spark, data_dir).collect()) == normalise(want_rows)
    assert normalise(jobs.contact_failed_uploads(spark, data_dir).collect()) == normalise(want_failed)


def test_contact_batch_load_uses_latest_upload(spark, sf001):
    uploads = sorted(landed_table(spark, sf001, "contact_uploads").collect(), key=lambda u: (u.arrived_at, u.upload_id))
    first_path = uploads[0].file_path
    latest = max((u for u in uploads if u.file_path == first_path), key=lambda u: (u.arrived_at, u.upload_id))
    ok, rows, _ = bf.contact_rows(latest.content)
    assert ok
    got = jobs.contact_batch_load(spark, sf001).collect()
    assert normalise(got) == normalise([(latest.upload_id, *r) for r in rows])


def test_contact_batch_load_fails_whole_file(spark, sf001):
    bad = [u for u in landed_table(spark, sf001, "contact_uploads").collect() if not bf.contact_rows(u.content)[0]]
    assert bad
    with pytest.raises(Exception):
        jobs.contact_batch_load(spark, sf001, file_path=bad[0].file_path).collect()


def test_landed_file_inventory(spark, data_dir):
    uploads = landed_table(spark, data_dir, "contact_uploads").collect()
    current = {}
    for u in uploads:
        if u.file_path.startswith("incoming/contacts/"):
            if u.file_path not in current or (u.arrived_at, u.upload_id) > (current[u.file_path].arrived_at, current[u.file_path].upload_id):
                current[u.file_path] = u
    want = [(p, u.arrived_at, len(u.content.encode("utf-8"))) for p, u in current.items()
            if not p.rsplit("/", 1)[-1].startswith(("_", ".")) and len(u.content.encode("utf-8")) > 0]
    assert normalise(jobs.landed_file_inventory(spark, data_dir).collect()) == normalise(want)


def test_weather_accepted_and_rejected(spark, data_dir):
    responses = landed_table(spark, data_dir, "weather_responses").collect()
    want_ok, want_bad = [], []
    for r in responses:
        reason, obs = bf.weather_reason(r.http_status, r.body)
        if reason:
            want_bad.append((r.response_id, reason))
        else:
            want_ok.append((r.response_id, r.location_id, *obs, r.fetched_at))
    assert normalise(jobs.weather_rejected_responses(spark, data_dir).collect()) == normalise(want_bad)
    assert normalise(jobs.weather_snapshot_ingest(spark, data_dir).collect()) == normalise(want_ok)


def test_action_ingest(spark, data_dir):
    import json
    seen, want = set(), []
    for m in landed_table(spark, data_dir, "action_messages").collect():
        if m.message_id in seen:
            continue
        seen.add(m.message_id)
        o = json.loads(m.payload)
        ts = o.get("timestamp")
        want.append((o.get("user_id"), o.get("action"), None if ts is None else float(ts)))
    assert normalise(jobs.action_stream_ingest(spark, data_dir).collect()) == normalise(want)
