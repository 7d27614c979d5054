"""Generated event messages: validation and flattening agree with the rules."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import normalise
from tidewater.operators import events as ev

VALUES = ["x", "", "ünï", 0, 7, -3, 2.5, 1e3, None, True, [], {}, {"a": 1}, "2024-03-01T10:00:00Z",
          "2024-03-01T10:00:00.123+02:00", "2024-03-01", 12345678901234567890]
KEYS = list(bf.TOP_TEXT) + ["extra", "processing_timestamp", "price", "product"]
PROP_KEYS = list(bf.PROP_TEXT) + list(bf.PROP_NUM) + ["other"]


TEXTS = ["x", "", "ünï", None, "2024-03-01T10:00:00Z", "2024-03-01T10:00:00.123+02:00", "2024-03-01"]
NUMBERS = [0, 7, -3, 2.5, 1e3, None, 12345678901234567890, 0.1]


def _value(rng: random.Random, key: str):
    """A value of the key's own JSON type most of the time, anything otherwise."""
    if rng.random() < 0.1:
        return rng.choice(VALUES)
    return rng.choice(NUMBERS if key in bf.PROP_NUM else TEXTS)


def _message(rng: random.Random) -> bytes:
    obj = {k: _value(rng, k) for k in rng.sample(KEYS, rng.randint(0, len(KEYS)))}
    choice = rng.random()
    if choice < 0.7:
        obj["properties"] = {k: _value(rng, k) for k in rng.sample(PROP_KEYS, rng.randint(0, len(PROP_KEYS)))}
    elif choice < 0.8:
        obj["properties"] = rng.choice([None, 5, "txt", [1], True])
    text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
    mutation = rng.random()
    if mutation < 0.04:
        text = text[: rng.randint(0, max(len(text) - 1, 0))]
    elif mutation < 0.06:
        text = text.replace('"', "'")
    elif mutation < 0.08:
        text = rng.choice(["[]", "5", "null", '"s"', "", "   ", "{} x", "{}", '{"properties": {}}'])
    elif mutation < 0.09:
        return text.encode("utf-8")[:5] + b"\xff\xfe" + text.encode("utf-8")[5:]
    return text.encode("utf-8")


def test_generated_messages(spark):
    # Made-up wire messages with random keys, types and defects.
    rng = random.Random(20240301)
    payloads = [(i, _message(rng)) for i in range(3000)]
    df = spark.createDataFrame(payloads, "message_id bigint, payload binary")
    got = {r.message_id: r.reason for r in ev.check_messages(df).select("message_id", "reason").collect()}
    want = {i: bf.reject_reason(p)[0] for i, p in payloads}
    assert got == want
    flat = ev.valid_events(df, F.current_timestamp(), keep=("message_id",)).drop("processing_timestamp")
    expected = []
    for i, p in payloads:
        reason, obj = bf.reject_reason(p)
        if reason is None:
            row = list(bf.flat_event(obj))
            expected.append(tuple([i] + row))
    assert normalise(flat.collect()) == normalise(expected)
