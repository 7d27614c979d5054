"""Session helpers: shared scratch space, UTC, and scoped configuration."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep their tables, exports and streaming checkpoints below it, so
    every executor sees them and they survive the loss of any one machine.
    When the session names no checkpoint folder, one is set below the
    catalog's warehouse folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # Unset: checkpoint below the catalog's warehouse, which the cluster
        # shares for managed tables.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new database or table name for one job run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def use_utc(spark: SparkSession) -> None:
    """Prepare the session for a job: UTC times and sized folder listing.

    All timestamps of these jobs are UTC, so the session zone is pinned to
    it. Tables partitioned by day have many folders; Spark lists them with
    a job of up to 10,000 tasks by default, one per folder. Unless the
    session sets it, the listing uses one task per core of the cluster.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if _LISTING_PARALLELISM not in spark.conf.getAll:
        spark.conf.set(_LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block, then restore them."""
    keys = dict(settings)
    explicit = spark.conf.getAll
    before = {k: explicit.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
