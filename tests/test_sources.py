"""File sources: listings, typed CSV and archive days."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tidewater.session import fresh_dir, session_conf
from tidewater.sources import files


def test_file_inventory_lists_data_files_under_prefix(spark):
    root = fresh_dir(spark, "inventory+(x)")
    # Made-up landed files; the writer also leaves _SUCCESS and .crc files, which are not data.
    spark.createDataFrame([("a,b",)], "value string").coalesce(1).write.text(f"{root}/incoming/contacts/day1")
    spark.createDataFrame([("c",)], "value string").coalesce(1).write.text(f"{root}/other/day1")
    listed = files.file_inventory(spark, root, "incoming/contacts/").collect()
    assert len(listed) == 1
    assert listed[0].file_path.startswith("incoming/contacts/day1/part-")
    assert listed[0].size_bytes == len("a,b\n")


def test_read_csv_typed_keeps_rows_with_bad_fields(spark):
    root = fresh_dir(spark, "typed_csv")
    # Made-up invoice-like lines; the second has a quantity that is not an integer.
    text = "no,qty,price\n1,2,2.5\n2,x,1.0\n"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{root}/csv")
    rows = files.read_csv_typed(spark, f"{root}/csv", "no INT, qty INT, price FLOAT").orderBy("no").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 2.5), (2, None, 1.0)]


def test_read_archive_day_prunes_to_the_day(spark):
    root = fresh_dir(spark, "archive_days")
    # Made-up archive lines in two day folders.
    df = spark.createDataFrame([('{"a":1}', dt.date(2024, 3, 1)), ('{"a":2}', dt.date(2024, 3, 2))],
                               "value string, archive_date date")
    df.write.partitionBy("archive_date").text(f"{root}/archive")
    day = files.read_archive_day(spark, f"{root}/archive", "2024-03-02")
    assert [r.line for r in day.collect()] == ['{"a":2}']
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(archive_date" in plan
    assert files.read_archive_day(spark, f"{root}/archive", "2024-03-09").count() == 0
    assert day.where(F.col("file_name").contains("archive_date=2024-03-02")).count() == 1


def test_one_csv_file_read_by_many_tasks(spark):
    """Made-up rows whose fields hold quotes, commas and line breaks."""
    root = fresh_dir(spark, "csv_blocks")
    rng = random.Random(6)
    texts = ["plain", 'say ""', '"', "a,b", "two\nlines", "\n\n", '"\n"', None, " padded ", "é\n漢", 'x"\n,"y']
    rows = [(n, rng.choice(texts), rng.choice(texts)) for n in range(3000)]
    schema = "n int, a string, b string"
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    spark.createDataFrame(rows, schema).coalesce(1).write.options(**options).csv(f"{root}/one")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        read = files.read_csv_in_blocks(spark, f"{root}/one", schema)
        assert spark.read.text(f"{root}/one").rdd.getNumPartitions() > 10
        got = normalise(read.collect())
    assert got == normalise(files.read_csv_typed(spark, f"{root}/one", schema).collect()) == normalise(rows)


def test_csv_lines_stay_where_they_are_read(spark, capsys):
    """Only the lines of records with line breaks may be shuffled."""
    root = fresh_dir(spark, "csv_unmoved")
    spark.range(100).selectExpr("id", "'x' as a").write.option("header", True).csv(f"{root}/lines")
    read = files.read_csv_in_blocks(spark, f"{root}/lines", "n long, a string")
    read.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "value#" in columns]
    assert sorted(r[0] for r in read.collect()) == list(range(100))


def test_csv_blocks_with_other_line_ends_and_odd_files(spark):
    root = fresh_dir(spark, "csv_lines")
    for name, text in {"crlf": 'n,a\r\n1,"x\r\ny"\r\n\r\n2,z\r\n', "header": '"n\nn",a\n3,x', "empty": "n,a\n", "open": 'n,a\n4,"x\n5,y\n'}.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\0").text(f"{root}/{name}")
    def read(name):
        return normalise(files.read_csv_in_blocks(spark, f"{root}/{name}", "n int, a string").where("n is not null").collect())
    assert read("crlf") == [(1, "x\r\ny"), (2, "z")]
    assert [r[0] for r in read("header")] == [3] and read("empty") == []
    with pytest.raises(Exception, match="not closed"):
        read("open")
