"""Data-quality checks: hand-made rows and the configured rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.conftest import duckdb_rows
from tidewater import jobs
from tidewater.operators import quality

AS_OF = dt.date(2024, 3, 10)
NOW = dt.datetime(2024, 3, 10, 0, 30)


@pytest.fixture()
def small(spark):
    rows = [(1, "a", 0.0), (2, "a", 10.0), (None, "a", 11.0), (4, None, -1.0), (5, None, None),
            (6, "b", 5.0), (7, "c", float("nan"))]
    return spark.createDataFrame(rows, "id bigint, key string, v double")


def _by_name(df):
    return {r.check_name: r for r in df.collect()}


def test_checks_on_small_rows(spark, small):
    rules = [quality.Rule("t", "null_check", "id", rule_id=1),
             quality.Rule("t", "duplicate_check", "key", rule_id=2),
             quality.Rule("t", "range_check", "v", min_value=0.0, max_value=10.0, rule_id=3),
             quality.Rule("t", "pattern_check", "key", rule_id=4)]
    res = _by_name(quality.run_checks({"t": small}, rules, AS_OF, NOW))
    assert set(res) == {"null_check_id", "duplicate_check_key", "range_check_v"}
    assert (res["null_check_id"].failed_rows, res["null_check_id"].total_rows) == (1, 7)
    assert res["duplicate_check_key"].failed_rows == 2  # 'a' and NULL
    assert res["range_check_v"].failed_rows == 2  # 11 and -1; NaN, NULL and the bounds pass
    assert math.isclose(res["null_check_id"].pass_ratio, 6 / 7)


def test_empty_partition_gives_zero_ratio(spark):
    empty = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "id bigint, d date")
    rules = [quality.Rule("t", "null_check", "id", partition_column="d", rule_id=1),
             quality.Rule("t", "duplicate_check", "id", partition_column="d", rule_id=2)]
    for r in quality.run_checks({"t": empty}, rules, AS_OF, NOW).collect():
        assert (r.failed_rows, r.total_rows, r.pass_ratio) == (0, 0, 0.0)


def _expected(data_dir):
    out = {}
    for rule_id, table, part, ctype, col, lo, hi in duckdb_rows(data_dir, "SELECT * FROM dq_rules"):
        if ctype not in quality.KNOWN_CHECKS:
            continue
        scope = f"FROM {table}" + (f" WHERE CAST({part} AS DATE) = DATE '{AS_OF}'" if part else "")
        total = duckdb_rows(data_dir, f"SELECT COUNT(*) {scope}")[0][0]
        if ctype == "null_check":
            failed = duckdb_rows(data_dir, f"SELECT COUNT(*) {scope} {'AND' if part else 'WHERE'} {col} IS NULL")[0][0]
        elif ctype == "duplicate_check":
            failed = duckdb_rows(data_dir, f"SELECT COUNT(*) FROM (SELECT {col} {scope} GROUP BY {col} HAVING COUNT(*) > 1)")[0][0]
        else:
            cond = f"({col} < {lo} OR {col} > {hi}) AND NOT isnan(CAST({col} AS DOUBLE))"
            failed = duckdb_rows(data_dir, f"SELECT COUNT(*) {scope} {'AND' if part else 'WHERE'} {cond}")[0][0]
        out[(table, f"{ctype}_{col}")] = (failed, total, (total - failed) / total if total else 0.0)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_configured_rules_match_counts(spark, scale, sf001, odd_dir):
    data_dir = sf001 if scale == "sf0.01" else odd_dir
    want = _expected(data_dir)
    got = jobs.dq_daily_check_run(spark, data_dir, now=NOW).collect()
    assert {(r.table_name, r.check_name): (r.failed_rows, r.total_rows, r.pass_ratio) for r in got} == want
    assert all(r.partition_date == AS_OF and r.checked_at == NOW for r in got)
    gate = jobs.dq_quality_gate(spark, data_dir).collect()
    assert {(r.table_name, r.check_name) for r in gate} == {k for k in want if not k[1].startswith("range")}
    for r in gate:
        failed, total, _ = want[(r.table_name, r.check_name)]
        assert r.passed == ((failed / total if total else 0.0) <= r.threshold)


def test_null_and_range_rules_share_one_scan(spark, sf001):
    from tidewater.sources.tables import landed_table
    profiles = landed_table(spark, sf001, "customer_profiles")
    rules = [quality.Rule("p", "null_check", "email", "created_date", rule_id=1),
             quality.Rule("p", "range_check", "age", "created_date", 18.0, 100.0, rule_id=2),
             quality.Rule("p", "null_check", "customer_id", "created_date", rule_id=3)]
    plan = quality.run_checks({"p": profiles}, rules, AS_OF, NOW)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(created_date), EqualTo(created_date" in plan


def test_backfill_equals_daily_runs(spark, sf001):
    from tidewater.sources.tables import landed_table
    rules = quality.rules_from_table(landed_table(spark, sf001, "dq_rules"))
    tables = {r.table_name: landed_table(spark, sf001, r.table_name) for r in rules}
    backfill = quality.run_checks_by_day(tables, rules, NOW).collect()
    by_day = {}
    for r in backfill:
        by_day.setdefault(r.partition_date, {})[(r.table_name, r.check_name)] = (r.failed_rows, r.total_rows, r.pass_ratio)
    partitioned = [r for r in rules if r.partition_column and r.check_type in quality.KNOWN_CHECKS]
    for day in [dt.date(2024, 2, 10), dt.date(2024, 3, 1), dt.date(2024, 3, 10), dt.date(2024, 3, 20)]:
        daily = quality.run_checks(tables, partitioned, day, NOW).collect()
        want = {(r.table_name, r.check_name): (r.failed_rows, r.total_rows, r.pass_ratio)
                for r in daily if r.total_rows > 0}
        got = {k: v for k, v in by_day.get(day, {}).items() if k in want or v[1] > 0}
        assert got == want
    unpartitioned = [r for r in rules if not r.partition_column and r.check_type in quality.KNOWN_CHECKS]
    once = {(r.table_name, r.check_name): (r.failed_rows, r.total_rows, r.pass_ratio)
            for r in quality.run_checks(tables, unpartitioned, AS_OF, NOW).collect()}
    assert by_day[None] == once
