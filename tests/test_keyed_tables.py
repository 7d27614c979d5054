"""Stored tables updated batch by batch: one row per key, whatever the order, also after a retry."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tidewater import jobs
from tidewater.operators import contacts
from tidewater.session import fresh_dir
from tidewater.sinks.keyed import KeyedTable
from tidewater.sources.tables import landed_table

SCHEMA = "id long, n long"


def added_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.fixture()
def table(spark):
    return KeyedTable(spark, fresh_dir(spark, "keyed"), SCHEMA, ["id"], parts=4)


def test_batches_add_up_also_when_one_runs_again(spark, table):
    rng = random.Random(1)
    want = {}
    for batch_id in range(4):
        rows = [(rng.choice([None, *range(12)]), rng.randint(1, 9)) for _ in range(8)]
        for key, n in rows:
            want[key] = want.get(key, 0) + n
        for _ in range(1 + batch_id % 2):
            table.update(added_up(spark.createDataFrame(rows, SCHEMA)), batch_id, added_up)
        assert normalise(table.read().collect()) == normalise(want.items())


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark, table):
    table.update(spark.range(40).withColumn("n", F.lit(1).cast("long")), 0, added_up)
    table.update(spark.createDataFrame([(5, 1)], SCHEMA), 1, added_up)
    folder = table.root.removeprefix("file:")
    assert len([f for f in os.listdir(f"{folder}/data/batch_id=0") if f.startswith("part=")]) == 4
    assert len([f for f in os.listdir(f"{folder}/data/batch_id=1") if f.startswith("part=")]) == 1
    assert normalise(table.read().collect()) == normalise((i, 2 if i == 5 else 1) for i in range(40))


def test_a_batch_that_broke_off_is_not_seen(spark, table):
    table.update(spark.createDataFrame([(1, 1)], SCHEMA), 0, added_up)
    spark.createDataFrame([(1, 99, 0)], f"{SCHEMA}, part int").write.partitionBy("part").parquet(f"{table.root}/data/batch_id=1")
    assert table.read().collect() == [(1, 1)]
    table.update(spark.createDataFrame([(1, 2)], SCHEMA), 1, added_up)
    assert table.read().collect() == [(1, 3)]


def test_empty_table_and_empty_batch(spark, table):
    assert table.read().count() == 0
    table.update(spark.createDataFrame([], SCHEMA), 0, added_up)
    assert table.read().count() == 0


def test_contacts_arriving_in_several_files(spark, sf001):
    """The same table whichever uploads arrive first."""
    folder = fresh_dir(spark, "uploads")
    uploads = landed_table(spark, sf001, "contact_uploads")
    uploads.where("upload_id % 3 = 1").coalesce(1).write.parquet(f"{folder}/contact_uploads.parquet")
    uploads.where("upload_id % 3 != 1").repartition(2).write.mode("append").parquet(f"{folder}/contact_uploads.parquet")
    want = contacts.current_records(contacts.latest_records(contacts.with_parsed(uploads))).select("id", "name", "email", "upload_id")
    assert normalise(jobs.contact_master_upsert(spark, folder).collect()) == normalise(want.collect())
