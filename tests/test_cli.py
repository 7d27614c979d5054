"""The command line runs a job and writes its result."""

from __future__ import annotations

from tidewater import __main__ as cli
from tidewater.session import fresh_dir


def test_list_shows_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "invoice_monthly_report" in out and "event_fan_out_stream" in out


def test_run_writes_output(spark, sf001):
    out = fresh_dir(spark, "cli") + "/top_region"
    assert cli.main(["top_region", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
