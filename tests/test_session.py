"""Session helpers: scoped settings, shared folders, UTC and listing."""

from __future__ import annotations

from tidewater import session


def test_session_conf_restores_settings(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    with session.session_conf(spark, {key: "dynamic", "spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get(key) == "dynamic"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_fresh_dirs_live_below_the_checkpoint_folder(spark):
    root = session.shared_root(spark)
    a, b = session.fresh_dir(spark, "x"), session.fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert session.fresh_name("db") != session.fresh_name("db")


def test_use_utc_pins_zone_and_sizes_listing(spark):
    session.use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == str(
        spark.sparkContext.defaultParallelism)
