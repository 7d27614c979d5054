"""Plain-Python statements of the job rules, row by row, for small inputs.

They are written from the rules alone, independently of the Spark code, and
serve as the expected results for jobs that have no SQL statement.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

TOP_TEXT = ("event_id", "event_type", "user_id", "session_id", "event_timestamp", "data_source", "schema_version")
PROP_TEXT = ("product", "country", "device_type", "page_url", "referrer")
PROP_NUM = ("price", "quantity")
_ABSENT = object()


def _no_constants(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def strict_json(text: str):
    return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_no_duplicates)


def _is_num(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def _is_text(v):
    return v is None or isinstance(v, str)


def reject_reason(payload: bytes):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = strict_json(text)
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    props = obj.get("properties", _ABSENT)
    if props is not _ABSENT and not isinstance(props, dict):
        return "bad_properties", None
    props = {} if props is _ABSENT else props
    if not all(_is_text(obj.get(k)) for k in TOP_TEXT):
        return "wrong_type", None
    if not all(_is_text(props.get(k)) for k in PROP_TEXT):
        return "wrong_type", None
    if not all(_is_num(props.get(k)) for k in PROP_NUM):
        return "wrong_type", None
    return None, obj


def iso_utc(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _as_bigint(v):
    """A JSON number as BIGINT: fractions truncated, out of range NULL."""
    if v is None:
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


def flat_event(obj: dict) -> tuple:
    """The fifteen flat columns, without processing_timestamp (14 values)."""
    props = obj.get("properties") or {}
    qty = props.get("quantity", _ABSENT)
    price = props.get("price")
    return (obj.get("event_id"), obj.get("event_type"), obj.get("user_id"), obj.get("session_id"),
            iso_utc(obj.get("event_timestamp")), obj.get("data_source"), obj.get("schema_version"),
            props.get("product"), None if price is None else float(price),
            1 if qty is _ABSENT else _as_bigint(qty),
            props.get("country"), props.get("device_type"), props.get("page_url"), props.get("referrer"))


def contact_rows(content: str):
    """(ok, rows, bad_lines) of one contact CSV text."""
    lines = re.split(r"\r?\n", content)[1:]
    rows, bad = [], 0
    for line in lines:
        if not line.strip():
            continue
        fields = next(csv.reader(io.StringIO(line)))
        fields = (fields + [None, None, None])[:3]
        fields = [None if f == "" else f for f in fields]
        if fields[0] is not None and not re.fullmatch(r"-?[0-9]+", fields[0]):
            bad += 1
        rows.append(fields)
    ok = bad == 0
    return ok, [(int(r[0]) if r[0] is not None else None, r[1], r[2]) for r in rows] if ok else [], bad


def weather_reason(status, body):
    if status is None or not (200 <= status <= 299):
        return "http_error", None
    if body is None:
        return "bad_body", None
    try:
        obj = strict_json(body)
    except ValueError:
        return "bad_body", None
    if not isinstance(obj, dict):
        return "bad_body", None
    cw = obj.get("current_weather")
    if not isinstance(cw, dict):
        return "missing_field", None
    temp, wind, time = cw.get("temperature"), cw.get("windspeed"), cw.get("time")
    if temp is None or wind is None or not _is_num(temp) or not _is_num(wind) or not isinstance(time, str):
        return "missing_field", None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?", time):
        return "missing_field", None
    try:
        at = dt.datetime.strptime(time, "%Y-%m-%dT%H:%M:%S" if len(time) == 19 else "%Y-%m-%dT%H:%M")
    except ValueError:
        return "missing_field", None
    return None, (float(temp), float(wind), at)
