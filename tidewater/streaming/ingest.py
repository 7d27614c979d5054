"""File and message ingestion streams: actions, contact files, weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import actions, contacts, events, journeys, weather
from tidewater.operators.actions import parse_actions
from tidewater.sinks.keyed import KeyedTable
from tidewater.streaming.common import dedup_messages, state_partitions, write_batch


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")


def start_action_ingest(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        interval: str | None = None, keep_ids_for: str | None = None,
                        partitions: int | None = None) -> StreamingQuery:
    """Decode user-action messages and append them to ``table``.

    Malformed JSON stops the query; after the input is fixed, a restart
    resumes from the last committed batch.
    """
    actions = parse_actions(dedup_messages(messages, keep_ids_for=keep_ids_for))
    writer = actions.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    with state_partitions(messages, partitions):
        return _trigger(writer, available_now, interval).toTable(table)


def start_contact_ingest(uploads: DataFrame, contacts_root: str, failed_root: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append each arriving contact file; record uploads that fail.

    Every upload is loaded, also a path seen before. An upload with a
    non-integer id loads nothing and is recorded with its bad line count;
    the other uploads of the batch continue.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = contacts.with_parsed(batch).persist()
        try:
            write_batch(contacts.loaded_from(parsed), contacts_root, batch_id)
            write_batch(contacts.failed_from(parsed), failed_root, batch_id)
        finally:
            parsed.unpersist()

    writer = uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def start_weather_ingest(responses: DataFrame, snapshot_root: str, rejected_root: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append accepted observations to the snapshot history; keep rejects apart.

    Repeated observation times are stored again (a history of snapshots).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = weather.with_observation(batch).persist()
        try:
            write_batch(weather.extract_observations_from(checked), snapshot_root, batch_id)
            write_batch(weather.rejections_from(checked), rejected_root, batch_id)
        finally:
            checked.unpersist()

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def action_tables(spark: SparkSession, root: str) -> tuple[KeyedTable, KeyedTable]:
    """The stored counts per user and hour, and those per hour, both split by hour."""
    return (KeyedTable(spark, f"{root}/by_user", actions.USER_COUNTS, ["hour_start"]),
            KeyedTable(spark, f"{root}/by_hour", actions.HOURLY_COUNTS, ["hour_start"]))


def start_action_counts(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                        interval: str | None = None, keep_ids_for: str | None = None,
                        partitions: int | None = None) -> StreamingQuery:
    """Keep the hourly counts of ``action_tables`` up to date.

    A message counts in its own hour, however late it arrives. The counts per
    user tell which users of an hour are new.
    """
    by_user, by_hour = action_tables(messages.sparkSession, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = by_user.update(actions.counts_by_user(batch), batch_id, actions.added_up)
        by_hour.replace(actions.hourly_counts(changed), batch_id)

    parsed = parse_actions(dedup_messages(messages, keep_ids_for=keep_ids_for))
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    with state_partitions(messages, partitions):
        return _trigger(writer, available_now, interval).start()


def start_session_updates(messages: DataFrame, sessions: KeyedTable, checkpoint: str, gap_minutes: int = 30,
                          available_now: bool = True, interval: str | None = None, keep_ids_for: str | None = None,
                          partitions: int | None = None) -> StreamingQuery:
    """Keep the sessions of all users up to date, split by ``user_id``.

    A late message extends its session, opens one of its own or joins two,
    however late it arrives.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = journeys.inactivity_sessions(batch, gap_minutes)
        sessions.update(new, batch_id, lambda rows: journeys.merged_sessions(rows, ["user_id"], gap_minutes))

    valid = events.valid_events(dedup_messages(messages, keep_ids_for=keep_ids_for), F.current_timestamp())
    writer = (valid.select("user_id", "event_timestamp").writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    with state_partitions(messages, partitions):
        return _trigger(writer, available_now, interval).start()


def start_contact_upsert(uploads: DataFrame, records: KeyedTable, failed_root: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the current record of each contact id in the stored table, split by ``id``.

    Records carry their version, so the order in which uploads are read
    doesn't matter. Uploads that fail are recorded, and the others go on.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = contacts.with_parsed(batch).persist()
        try:
            records.update(contacts.latest_records(parsed), batch_id, contacts.current_records)
            write_batch(contacts.failed_from(parsed), failed_root, batch_id)
        finally:
            parsed.unpersist()

    writer = uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()
