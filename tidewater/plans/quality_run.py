"""Daily data-quality run: checks from a rule table, results appended to a log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import utc_literal
from tidewater.operators import quality
from tidewater.sinks.tables import TableSpec, append_table, declare_table


def results_spec(table: str) -> TableSpec:
    return TableSpec(table, quality.RESULT_COLUMNS, comment="Data-quality check results")


def run_daily_checks(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame], as_of: dt.date,
                     now: dt.datetime, results_table: str) -> DataFrame:
    """Run every known rule on its table's ``as_of`` partition and append the results.

    Reruns add rows. Returns the rows this run appended.
    """
    results = quality.run_checks(tables, quality.rules_from_table(rules), as_of, now)
    declare_table(spark, results_spec(results_table))
    append_table(results, spark, results_table)
    return spark.table(results_table).where(F.col("checked_at") == utc_literal(now))


def quarantine(rows: DataFrame, rules: list[quality.Rule], clean_table: str, quarantine_table: str) -> None:
    """Write the rows that break no rule to one new table, and the others with ``broken_rules`` to another."""
    checked = quality.with_broken_rules(rows, rules).persist()
    try:
        checked.where("size(broken_rules) = 0").drop("broken_rules").write.saveAsTable(clean_table)
        checked.where("size(broken_rules) > 0").write.saveAsTable(quarantine_table)
    finally:
        checked.unpersist()
