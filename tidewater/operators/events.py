"""Commerce event messages: validation, flattening, archive lines and packing.

A wire message is UTF-8 JSON bytes. It is valid when it parses as exactly
one strict JSON object (no single quotes, no trailing text), its
``properties`` key is absent or an object, and the known fields have their
JSON types (ids, names and timestamps text; price and quantity numbers).
The first failing rule names the reason a message is rejected.

Flat events have fifteen columns; ``quantity`` is 1 only when the key is
absent and stays NULL when it is JSON ``null``.

Differences from a Python ``json.loads`` reading: duplicate keys and the
non-standard ``NaN``/``Infinity`` literals are rejected as invalid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.parsing import iso_timestamp, plain_decimal
from tidewater.functions.rows import select_where
from tidewater.operators.activity import trailing_interval

TOP_TEXT_FIELDS = ("event_id", "event_type", "user_id", "session_id", "event_timestamp",
                   "data_source", "schema_version")
PROPERTY_TEXT_FIELDS = ("product", "country", "device_type", "page_url", "referrer")
PROPERTY_NUMBER_FIELDS = ("price", "quantity")
# Keys of properties_json, in this order.
PROPERTY_KEYS = ("product", "price", "quantity", "country", "device_type", "page_url", "referrer")

FLAT_COLUMNS = (
    ("event_id", "string"), ("event_type", "string"), ("user_id", "string"), ("session_id", "string"),
    ("event_timestamp", "timestamp"), ("processing_timestamp", "timestamp"), ("data_source", "string"),
    ("schema_version", "string"), ("product", "string"), ("price", "double"), ("quantity", "bigint"),
    ("country", "string"), ("device_type", "string"), ("page_url", "string"), ("referrer", "string"),
)
FLAT_NAMES = tuple(c for c, _ in FLAT_COLUMNS)

HISTORY_COLUMNS = (
    ("event_id", "string"), ("event_type", "string"), ("user_id", "string"), ("session_id", "string"),
    ("event_timestamp", "timestamp"), ("properties_json", "string"), ("data_source", "string"),
    ("schema_version", "string"), ("processing_timestamp", "timestamp"), ("event_date", "date"),
    ("load_id", "bigint"),
)
HISTORY_NAMES = tuple(c for c, _ in HISTORY_COLUMNS)

# Archive and live timestamps keep microseconds in JSON text.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def payload_text(payload: Column) -> Column:
    """Message bytes as text (bytes are kept; validity is checked separately)."""
    return payload.cast("string")


def check_messages(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_event`` (the parsed payload, VARIANT) and ``reason`` (NULL if valid).

    ``reason`` is the first rule a message breaks: ``invalid_utf8``,
    ``invalid_json``, ``not_object``, ``bad_properties``, ``wrong_type``.
    The payload is parsed once per row: the parsed value and its type name are
    computed in projections of their own, which the optimizer keeps apart
    because the verdict refers to them many times.
    """
    text = payload_text(F.col(payload_col))
    parsed = J.with_json(messages.withColumn("_utf8", F.is_valid_utf8(text)), text, "_event")
    typed_kind = parsed.withColumn("_kind", J.variant_type(F.col("_event")))
    v, kind = F.col("_event"), F.col("_kind")
    obj = kind.startswith("OBJECT")
    typed = F.lit(True)
    for name in TOP_TEXT_FIELDS:
        typed = typed & J.is_text_or_null(v, f"$.{name}")
    for name in PROPERTY_TEXT_FIELDS:
        typed = typed & J.is_text_or_null(v, f"$.properties.{name}")
    for name in PROPERTY_NUMBER_FIELDS:
        typed = typed & J.is_number_or_null(v, f"$.properties.{name}")
    reason = (F.when(~F.col("_utf8"), F.lit("invalid_utf8"))
              .when(v.isNull(), F.lit("invalid_json"))
              .when(~obj, F.lit("not_object"))
              .when(~J.is_object_or_absent(v, "$.properties"), F.lit("bad_properties"))
              .when(~typed, F.lit("wrong_type")))
    return typed_kind.withColumn("reason", reason).drop("_utf8", "_kind")


def with_validation(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """``check_messages`` with ``_event`` set only for valid messages."""
    checked = check_messages(messages, payload_col)
    return checked.withColumn("_event", F.when(F.col("reason").isNull(), F.col("_event")))


def flat_columns(processed_at: Column, event_col: str = "_event") -> list[Column]:
    """Expressions of the fifteen flat columns over a parsed valid message."""
    v = F.col(event_col)
    qty_absent = J.is_absent(v, "$.properties.quantity")
    cols = {
        "event_id": J.get(v, "$.event_id", "string"),
        "event_type": J.get(v, "$.event_type", "string"),
        "user_id": J.get(v, "$.user_id", "string"),
        "session_id": J.get(v, "$.session_id", "string"),
        "event_timestamp": iso_timestamp(J.get(v, "$.event_timestamp", "string")),
        "processing_timestamp": processed_at.cast("timestamp"),
        "data_source": J.get(v, "$.data_source", "string"),
        "schema_version": J.get(v, "$.schema_version", "string"),
        "product": J.get(v, "$.properties.product", "string"),
        "price": J.get(v, "$.properties.price", "double"),
        "quantity": F.when(qty_absent, F.lit(1).cast("bigint")).otherwise(
            J.get(v, "$.properties.quantity", "bigint")),
        "country": J.get(v, "$.properties.country", "string"),
        "device_type": J.get(v, "$.properties.device_type", "string"),
        "page_url": J.get(v, "$.properties.page_url", "string"),
        "referrer": J.get(v, "$.properties.referrer", "string"),
    }
    return [cols[c].alias(c) for c in FLAT_NAMES]


def flatten(checked: DataFrame, processed_at: Column, event_col: str = "_event",
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Fifteen flat columns (after any ``keep`` columns) of the valid checked messages."""
    cols = [F.col(c) for c in keep] + flat_columns(processed_at, event_col)
    return select_where(checked, F.col("reason").isNull(), cols)


def valid_events(messages: DataFrame, processed_at: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat rows of the valid messages (no deduplication)."""
    return flatten(check_messages(messages), processed_at, keep=keep)


def rejects(checked: DataFrame) -> DataFrame:
    """``message_id, payload, reason`` of the rejected checked messages."""
    return select_where(checked, F.col("reason").isNotNull(),
                        [F.col("message_id"), F.col("payload"), F.col("reason")])


def dead_letters(messages: DataFrame) -> DataFrame:
    """``message_id, payload, reason`` of rejected messages."""
    return rejects(check_messages(messages))


def pack_properties(product: Column, price: Column, quantity: Column, country: Column, device_type: Column,
                    page_url: Column, referrer: Column) -> Column:
    """Properties as a JSON object in fixed key order, keys with NULL left out.

    A price is written as its shortest plain decimal: ``1132``, not ``1132.0``.
    """
    number = F.try_parse_json(plain_decimal(price))
    return F.to_json(F.struct(product.alias("product"), number.alias("price"), quantity.alias("quantity"),
                              country.alias("country"), device_type.alias("device_type"),
                              page_url.alias("page_url"), referrer.alias("referrer")))


def archive_lines_to_history(lines: DataFrame, day: str, load_id: int, line_col: str = "line") -> DataFrame:
    """History rows from archived flat-event JSON lines of one day.

    Lines that are not one JSON object are left out. ``event_date`` is the
    archive day (the processing date), not the event's own date.
    """
    parsed = J.with_json(lines, F.col(line_col), "_line").withColumn("_kind", J.variant_type(F.col("_line")))
    e = F.col("_line")
    cols = [
        J.get(e, "$.event_id", "string").alias("event_id"),
        J.get(e, "$.event_type", "string").alias("event_type"),
        J.get(e, "$.user_id", "string").alias("user_id"),
        J.get(e, "$.session_id", "string").alias("session_id"),
        iso_timestamp(J.get(e, "$.event_timestamp", "string")).alias("event_timestamp"),
        pack_properties(
            J.get(e, "$.product", "string"), J.get(e, "$.price", "double"), J.get(e, "$.quantity", "bigint"),
            J.get(e, "$.country", "string"), J.get(e, "$.device_type", "string"),
            J.get(e, "$.page_url", "string"), J.get(e, "$.referrer", "string")).alias("properties_json"),
        J.get(e, "$.data_source", "string").alias("data_source"),
        J.get(e, "$.schema_version", "string").alias("schema_version"),
        iso_timestamp(J.get(e, "$.processing_timestamp", "string")).alias("processing_timestamp"),
        F.lit(day).cast("date").alias("event_date"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        *([F.col("file_name")] if "file_name" in lines.columns else []),
    ]
    return select_where(parsed, F.col("_kind").startswith("OBJECT"), cols)


def recent_event_metrics(flat: DataFrame, now, window: str = "1 hour") -> DataFrame:
    """Per event type over events after ``now - window`` (strict, no upper bound):
    count and average non-NULL price, most frequent first."""
    recent = trailing_interval(flat, "event_timestamp", window, now)
    return (recent.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"),
                                             F.avg("price").alias("avg_price"))
            .orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_first()))


def recent_live_metrics(messages: DataFrame, now, window: str = "1 hour") -> DataFrame:
    """``recent_event_metrics`` over live rows derived from wire messages.

    Messages are validated and flattened (narrow), filtered to the window,
    and only then deduplicated by ``message_id``, so the shuffle carries
    just the recent events.
    """
    flat = valid_events(messages, F.current_timestamp(), keep=("message_id",))
    # Copies of a message are identical, so a distinct over the id and the
    # used columns removes them, combining partially before the shuffle.
    flat = flat.select("message_id", "event_timestamp", "event_type", "price")
    recent = trailing_interval(flat, "event_timestamp", window, now).distinct()
    return recent_event_metrics(recent, now, window)


def row_digest(cols: list[str] | tuple[str, ...]) -> Column:
    """SHA-256 of a row's values in fixed order, NULLs and microseconds kept."""
    opts = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), opts), 256)


def reconcile(live: DataFrame, archive: DataFrame, cols: tuple[str, ...] = FLAT_NAMES) -> DataFrame:
    """Row counts and multiset differences of two flat-event tables.

    Each row is reduced to a digest of its values, and both sides are
    counted per digest in one grouping: one shuffle of 32-byte keys instead
    of whole rows, and no join.
    """
    tagged = (live.select(row_digest(cols).alias("d"), F.lit(1).alias("l"), F.lit(0).alias("a"))
              .unionByName(archive.select(row_digest(cols).alias("d"), F.lit(0).alias("l"), F.lit(1).alias("a"))))
    per_row = tagged.groupBy("d").agg(F.sum("l").alias("l"), F.sum("a").alias("a"))
    return per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("live_rows"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("archive_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("a"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_live"),
        F.coalesce(F.sum(F.greatest(F.col("a") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_archive"),
    )


def dead_letter_counts(messages: DataFrame) -> DataFrame:
    """Rejected distinct messages per publish day and reason, for monitoring the dead-letter store."""
    checked = check_messages(messages.select("message_id", "publish_time", "payload"))
    rejected = select_where(checked, F.col("reason").isNotNull(),
                            [F.col("message_id"), F.to_date("publish_time").alias("publish_date"), F.col("reason")])
    return (rejected.groupBy("publish_date", "reason").agg(F.count_distinct("message_id").alias("messages"))
            .orderBy("publish_date", "reason"))


def events_by_country(flat: DataFrame) -> DataFrame:
    """Per country and device type: events, events with revenue, and revenue
    (price times quantity, NULL when either is NULL). NULL is a group."""
    revenue = F.col("price") * F.col("quantity")
    return (flat.groupBy("country", "device_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(revenue).alias("priced_events"),
        F.sum(revenue).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first(),
                 F.col("device_type").asc_nulls_first()))


def live_events_by_country(messages: DataFrame) -> DataFrame:
    """``events_by_country`` over live rows derived from wire messages, one per message id."""
    flat = valid_events(messages, F.current_timestamp(), keep=("message_id",))
    flat = flat.select("message_id", "country", "device_type", "price", "quantity")
    return events_by_country(flat.distinct())


def serving_layer_report(history: DataFrame, live: DataFrame) -> DataFrame:
    """Events and users per UTC day and event type over history and live table; each event id counts once."""
    columns = [F.to_date("event_timestamp").alias("event_day"), F.col("event_type"), F.col("event_id"), F.col("user_id")]
    both = history.select(*columns).union(live.select(*columns)).where("event_id is not null")
    return both.groupBy("event_day", "event_type").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("user_id").alias("users"))
