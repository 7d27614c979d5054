"""Joining small archive files; the lines are made up."""

from __future__ import annotations

import pytest

from tidewater.session import fresh_dir
from tidewater.sinks.compaction import CompactedArchive

LINES = [(f"2024-01-0{1 + i % 2}", ['{"a": 1}', '{"trunc', "x\ry", "é 🙂", " "][i % 5]) for i in range(400)]


@pytest.fixture
def archive(spark):
    root = fresh_dir(spark, "compaction")
    spark.createDataFrame(LINES, "archive_date string, value string").repartition(10).write.partitionBy("archive_date").text(f"{root}/archive")
    return CompactedArchive(spark, f"{root}/archive", f"{root}/joined")


def lines(archive):
    return sorted((str(r["archive_date"]), r["line"]) for r in archive.read().collect())


def test_lines_stay_and_files_become_few(archive):
    assert archive.current_files().count() == 20 and lines(archive) == sorted(LINES)
    assert archive.compact() == 20
    assert archive.current_files().count() == 2 and lines(archive) == sorted(LINES)
    assert archive.compact() == 0


def test_files_come_near_the_target_size(archive):
    archive.compact(target_bytes=400)
    sizes = [(r["day"], r["bytes"]) for r in archive.current_files().collect()]
    assert lines(archive) == sorted(LINES) and max(size for _, size in sizes) <= 600
    assert sum(size < 200 for _, size in sizes) <= 2
    assert archive.compact(target_bytes=400) == 0


def test_new_files_and_broken_runs_lose_and_double_nothing(spark, archive, monkeypatch):
    read = archive._lines
    new = [("2024-01-01", "late"), ("2024-01-03", "new day")]

    def files_arrive(paths):
        spark.createDataFrame(new, "archive_date string, value string").write.mode("append").partitionBy("archive_date").text(archive.archive)
        return read(paths)

    def breaks(paths):
        raise OSError("made up for the test")

    monkeypatch.setattr(archive, "_lines", breaks)
    with pytest.raises(OSError):
        archive.compact()
    monkeypatch.setattr(archive, "_lines", files_arrive)
    archive.compact()
    monkeypatch.setattr(archive, "_lines", read)
    assert lines(archive) == sorted(LINES + new)
    archive.compact()
    assert lines(archive) == sorted(LINES + new)


def test_the_newest_batch_of_a_stream_may_be_written_again(spark):
    root = fresh_dir(spark, "compaction_batches")
    archive = CompactedArchive(spark, f"{root}/archive", f"{root}/joined")
    for batch in (0, 1, 2, 2):
        rows = spark.createDataFrame([(f"{batch} {i}",) for i in range(9)], "value string").repartition(3)
        rows.write.mode("overwrite").text(f"{root}/archive/archive_date=2024-01-01/batch_id={batch}")
        archive.compact()
    assert lines(archive) == [("2024-01-01", f"{batch} {i}") for batch in range(3) for i in range(9)]
