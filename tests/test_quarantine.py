"""Splitting rows by quality rules into a clean table and a quarantine; the rows are made up."""

from __future__ import annotations

from tidewater.operators.quality import Rule
from tidewater.plans.quality_run import quarantine
from tidewater.session import fresh_dir, fresh_name


def test_each_row_stands_in_one_table(spark):
    db = fresh_name("quarantine")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_dir(spark, 'quarantine')}'")
    rows = [(1, "a", 5.0), (2, "a", 11.0), (3, None, 5.0), (4, None, None), (5, "b", float("nan")), (6, "", 10.0), (7, "B", 0.5)]
    rules = [Rule("t", "null_check", "name", rule_id=1), Rule("t", "duplicate_check", "name", rule_id=2),
             Rule("t", "range_check", "amount", None, 1.0, 10.0, rule_id=3), Rule("t", "pattern_check", "name", rule_id=4)]
    quarantine(spark.createDataFrame(rows, "id long, name string, amount double"), rules, f"{db}.clean", f"{db}.bad")
    assert sorted(r["id"] for r in spark.table(f"{db}.clean").collect()) == [5, 6]
    bad = {r["id"]: [b["rule_id"] for b in r["broken_rules"]] for r in spark.table(f"{db}.bad").collect()}
    assert bad == {1: [2], 2: [2, 3], 3: [1, 2], 4: [1, 2], 7: [3]}
    assert spark.table(f"{db}.clean").columns == ["id", "name", "amount"]
