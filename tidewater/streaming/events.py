"""Commerce event stream: live table, JSON-lines archive and dead letters.

* ``start_speed_layer`` - valid events, flattened, appended to a live table.
* ``start_archive``     - valid events as JSON lines, one folder per
  processing date (``archive_date``), null fields kept.
* ``start_fan_out``     - parses each micro-batch once and feeds the live
  table, the archive and the dead-letter store from it.

The same ``tidewater.operators.events`` functions serve batch and stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.operators import events as ev
from tidewater.sources.files import read_archive_day
from tidewater.streaming.common import dedup_messages, state_partitions, write_batch

ARCHIVE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ev.JSON_TIMESTAMP_FORMAT}


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")


def start_speed_layer(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                      interval: str | None = None, keep_ids_for: str | None = None,
                      partitions: int | None = None) -> StreamingQuery:
    """Append flat valid events to ``table``, creating it if missing.

    The file sink behind the table records each committed batch, so a
    restart neither loses nor repeats rows.
    """
    flat = ev.valid_events(dedup_messages(messages, keep_ids_for=keep_ids_for), F.current_timestamp())
    writer = flat.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    with state_partitions(messages, partitions):
        return _trigger(writer, available_now, interval).toTable(table)


def write_archive_batch(flat: DataFrame, root: str, batch_id: int) -> None:
    """Add flat events to the archive as ``archive_date=<day>/batch_id=<n>``, in JSON lines.

    The day is the UTC date of processing. Spark keeps a batch's time with
    its offsets, so a retry has the same day and replaces its own folder.
    """
    dated = flat.withColumns({"archive_date": F.to_date("processing_timestamp"), "batch_id": F.lit(batch_id)})
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**ARCHIVE_OPTIONS)
     .partitionBy("archive_date", "batch_id").json(root))


def start_archive(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                  interval: str | None = None, keep_ids_for: str | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Archive valid events as JSON lines, one folder per day of processing."""
    flat = ev.valid_events(dedup_messages(messages, keep_ids_for=keep_ids_for), F.current_timestamp())
    writer = flat.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_archive_batch(batch, root, batch_id))
    with state_partitions(messages, partitions):
        return _trigger(writer, available_now, interval).start()


def start_fan_out(messages: DataFrame, live_root: str, archive_root: str, dead_root: str, checkpoint: str,
                  available_now: bool = True, interval: str | None = None,
                  keep_ids_for: str | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Parse once, then write the live table, the archive and the dead letters.

    Each batch is kept as flat columns and reason, with the payload of
    rejects only, and all three sinks are written from that. The writes are
    not atomic together; each replaces its own batch folder, so a retried
    batch makes every sink whole again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            flat = batch.where("reason is null").select(*ev.FLAT_NAMES)
            write_batch(flat, live_root, batch_id)
            write_archive_batch(flat, archive_root, batch_id)
            write_batch(batch.where("reason is not null").select("message_id", "payload", "reason"), dead_root, batch_id)
        finally:
            batch.unpersist()

    checked = ev.check_messages(dedup_messages(messages, keep_ids_for=keep_ids_for))
    rejected = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    parsed = checked.select("message_id", "reason", rejected, *ev.flat_columns(F.current_timestamp()))
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    with state_partitions(messages, partitions):
        return _trigger(writer, available_now, interval).start()


def start_dead_letters(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None, keep_ids_for: str | None = None,
                       partitions: int | None = None) -> StreamingQuery:
    """Store each rejected message with its payload and reason."""
    rejects = ev.dead_letters(dedup_messages(messages, keep_ids_for=keep_ids_for))
    writer = rejects.writeStream.outputMode("append").format("parquet").option("path", root) \
        .option("checkpointLocation", checkpoint)
    with state_partitions(messages, partitions):
        return _trigger(writer, available_now, interval).start()


def flat_schema() -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in ev.FLAT_COLUMNS))


def read_live(spark: SparkSession, root: str) -> DataFrame:
    """The fan-out live table: all committed batch folders."""
    return spark.read.schema(flat_schema()).parquet(root).select(*ev.FLAT_NAMES)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive read back as flat events with ``archive_date``."""
    schema = StructType.fromDDL(", ".join(f"{c} {t}" for c, t in ev.FLAT_COLUMNS)
                                + ", batch_id bigint, archive_date date")
    df = spark.read.schema(schema).option("timestampFormat", ev.JSON_TIMESTAMP_FORMAT).json(root)
    return df.select(*ev.FLAT_NAMES, "archive_date")


def read_archive_lines(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Raw JSON lines of one archive day, pruned to that day's folders."""
    return read_archive_day(spark, root, day).select("line", "file_name")
