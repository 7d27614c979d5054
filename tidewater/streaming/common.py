"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import session_conf


def dedup_messages(messages: DataFrame, id_col: str = "message_id", keep_ids_for: str | None = None) -> DataFrame:
    """Drop redelivered copies of a message, however late either lands.

    The stream remembers all ids. With ``keep_ids_for``, such as ``7 days``,
    it forgets an id that long after the message arrived, which bounds its
    state; a copy that arrives later still counts as a new message. Messages
    are never dropped for being late.
    """
    if keep_ids_for is None or not messages.isStreaming:
        return messages.dropDuplicates([id_col])
    arriving = messages.withColumn("_arrived_at", F.current_timestamp()).withWatermark("_arrived_at", keep_ids_for)
    return arriving.dropDuplicatesWithinWatermark([id_col]).drop("_arrived_at")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def state_partitions(stream: DataFrame, partitions: int | None = None) -> Iterator[None]:
    """Start a stateful stream with a chosen number of state partitions.

    A stream fixes its number of state-store partitions when it first runs
    (it is kept in the checkpoint). The session default suits batch
    shuffles; by default the stream takes the cluster's parallelism, one
    state partition per core. The state store is RocksDB unless the session
    names another provider.
    """
    spark = stream.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(n)}
    if _PROVIDER not in spark.conf.getAll:
        # State lives in RocksDB, off the JVM heap, unless the session chose otherwise.
        settings[_PROVIDER] = _ROCKSDB_PROVIDER
    with session_conf(spark, settings):
        yield
