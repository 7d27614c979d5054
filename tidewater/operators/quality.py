"""Configurable data-quality checks: null, duplicate and range.

Rules name a table, an optional partition column, a check type and a
column. Each rule runs on the rows of its table whose partition column falls
on ``as_of`` (all rows when no partition column is set):

* ``null_check``      - failed rows are NULLs (empty text and NaN pass).
* ``duplicate_check`` - failures are distinct values, NULL counting as one,
  that occur more than once (values, not rows).
* ``range_check``     - failed rows lie below ``min_value`` or above
  ``max_value``; the bounds themselves, NULL and NaN pass.

All null and range rules of one table scope are answered by one aggregate
over one scan; each duplicate rule is one grouped aggregate. The rule list
itself is configuration (a handful of rows) and is read on the driver to
build the plan; the data never leaves the executors.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType, TimestampNTZType, TimestampType

from tidewater.functions.parsing import utc_literal

log = logging.getLogger(__name__)

KNOWN_CHECKS = ("null_check", "duplicate_check", "range_check")

RESULT_COLUMNS = (
    ("partition_date", "date"), ("check_name", "string"), ("table_name", "string"),
    ("failed_rows", "bigint"), ("total_rows", "bigint"), ("pass_ratio", "double"),
    ("checked_at", "timestamp"),
)


@dataclass(frozen=True)
class Rule:
    table_name: str
    check_type: str
    column_name: str
    partition_column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    rule_id: int | None = None

    @property
    def check_name(self) -> str:
        return f"{self.check_type}_{self.column_name}"


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Read a rule table (rule_id, table_name, partition_column, check_type,
    column_name, min_value, max_value) into rules, in rule_id order."""
    rows = rules.orderBy("rule_id").collect()
    return [Rule(r["table_name"], r["check_type"], r["column_name"], r["partition_column"],
                 r["min_value"], r["max_value"], r["rule_id"]) for r in rows]


def current_partition(df: DataFrame, column: str | None, as_of: dt.date) -> DataFrame:
    """Rows whose partition column falls on ``as_of``; all rows without a column.

    Dates compare by equality and timestamps by a half-open day range, so
    the filter reaches the Parquet scan and partition pruning.
    """
    if not column:
        return df
    col = F.col(column)
    typ = df.schema[column].dataType
    day = F.lit(as_of)
    if isinstance(typ, DateType):
        return df.where(col == day)
    if isinstance(typ, (TimestampType, TimestampNTZType)):
        start = utc_literal(dt.datetime(as_of.year, as_of.month, as_of.day)).cast(typ.simpleString())
        end = utc_literal(dt.datetime(as_of.year, as_of.month, as_of.day) + dt.timedelta(days=1)).cast(typ.simpleString())
        return df.where((col >= start) & (col < end))
    if isinstance(typ, StringType):
        return df.where(F.to_date(col) == day)
    return df.where(F.to_date(col) == day)


def _null_failed(col: Column) -> Column:
    return F.count_if(col.isNull())


def _out_of_range(col: Column, lo: float | None, hi: float | None, floating: bool) -> Column:
    if lo is None or hi is None:
        raise ValueError("range_check needs both min_value and max_value")
    out_of_range = (col < F.lit(lo)) | (col > F.lit(hi))
    if floating:
        # Spark orders NaN above every number; NaN passes like NULL does.
        out_of_range = out_of_range & ~F.isnan(col)
    return out_of_range


def _range_failed(col: Column, lo: float | None, hi: float | None, floating: bool) -> Column:
    return F.count_if(_out_of_range(col, lo, hi, floating))


def with_broken_rules(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rows`` with ``broken_rules``, an array of ``rule_id, check_name`` that is empty for a clean row.

    Every rule looks at all rows. A row breaks a duplicate rule if another row
    has the same value, NULL being one. Unknown check types are reported and
    skipped.
    """
    broken = []
    for n, rule in enumerate(rules):
        column = F.col(f"`{rule.column_name}`")
        if rule.check_type == "null_check":
            fails = column.isNull()
        elif rule.check_type == "range_check":
            floating = isinstance(rows.schema[rule.column_name].dataType, (FloatType, DoubleType))
            fails = _out_of_range(column, rule.min_value, rule.max_value, floating)
        elif rule.check_type == "duplicate_check":
            # A join and no window: adaptive execution splits the rows of a frequent value over tasks.
            repeated = (rows.groupBy(column.alias(f"_value{n}")).agg(F.count("*").alias(f"_rows{n}")).where(f"_rows{n} > 1"))
            rows = rows.join(repeated, column.eqNullSafe(F.col(f"_value{n}")), "left")
            fails = F.col(f"_rows{n}").isNotNull()
        else:
            log.warning("skipping rule %s: unknown check type %r", rule.rule_id, rule.check_type)
            continue
        broken.append(F.when(fails, F.struct(F.lit(rule.rule_id).cast("long").alias("rule_id"), F.lit(rule.check_name).alias("check_name"))))
    named = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<struct<rule_id:bigint,check_name:string>>")
    helpers = [f"_{kind}{n}" for n in range(len(rules)) for kind in ("value", "rows")]
    return rows.withColumn("broken_rules", named).drop(*helpers)


def run_checks(tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.date,
               now: dt.datetime) -> DataFrame:
    """One result row per rule of a known type; unknown types are reported and skipped."""
    known = []
    for rule in rules:
        if rule.check_type not in KNOWN_CHECKS:
            log.warning("skipping rule %s: unknown check type %r", rule.rule_id, rule.check_type)
            continue
        if rule.table_name not in tables:
            raise KeyError(f"rule {rule.rule_id}: table {rule.table_name!r} is not available")
        known.append(rule)

    parts: list[DataFrame] = []
    scopes: dict[tuple[str, str | None], list[Rule]] = {}
    for rule in known:
        scopes.setdefault((rule.table_name, rule.partition_column), []).append(rule)

    for (table, part_col), scope_rules in scopes.items():
        scoped = current_partition(tables[table], part_col, as_of)
        # Null and range rules: one aggregate over one scan of the scope.
        single = [r for r in scope_rules if r.check_type != "duplicate_check"]
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for i, rule in enumerate(single):
            col = F.col(f"`{rule.column_name}`")
            if rule.check_type == "null_check":
                aggs.append(_null_failed(col).alias(f"f{i}"))
            else:
                floating = isinstance(scoped.schema[rule.column_name].dataType, (FloatType, DoubleType))
                aggs.append(_range_failed(col, rule.min_value, rule.max_value, floating).alias(f"f{i}"))
        one = scoped.agg(*aggs)
        if single:
            entries = F.array(*[
                F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.check_name).alias("check_name"),
                         F.col(f"f{i}").cast("bigint").alias("failed_rows"))
                for i, r in enumerate(single)])
            parts.append(one.select(F.lit(table).alias("table_name"), F.col("total_rows"),
                                    F.inline(entries)))
        # Duplicate rules: one grouped aggregate each.
        for rule in scope_rules:
            if rule.check_type != "duplicate_check":
                continue
            counts = scoped.groupBy(F.col(f"`{rule.column_name}`")).agg(F.count(F.lit(1)).alias("n"))
            dup = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                             F.count_if(F.col("n") > 1).cast("bigint").alias("failed_rows"))
            parts.append(dup.select(F.lit(table).alias("table_name"), "total_rows",
                                    F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                                    F.lit(rule.check_name).alias("check_name"), "failed_rows"))

    if not parts:
        raise ValueError("no rule of a known check type")
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return results.select(
        F.lit(as_of).alias("partition_date"),
        "check_name", "table_name", "failed_rows", F.col("total_rows").cast("bigint").alias("total_rows"),
        pass_ratio(F.col("total_rows"), F.col("failed_rows")).alias("pass_ratio"),
        utc_literal(now).alias("checked_at"),
    )


def run_checks_by_day(tables: dict[str, DataFrame], rules: list[Rule], now: dt.datetime) -> DataFrame:
    """Every known rule for every day of its partition column, in one pass per scope.

    Where ``run_checks`` answers one day, this groups by the day instead:
    one aggregate per (table, partition column) covers all null and range
    rules for all days, and one grouped aggregate per duplicate rule counts
    (day, value) pairs. A backfill over a year is then a few jobs, not a
    few hundred. Rules without a partition column are checked over all rows
    once, with a NULL ``partition_date``. Days without rows give no row.
    """
    known = [r for r in rules if r.check_type in KNOWN_CHECKS]
    for rule in rules:
        if rule.check_type not in KNOWN_CHECKS:
            log.warning("skipping rule %s: unknown check type %r", rule.rule_id, rule.check_type)
    scopes: dict[tuple[str, str | None], list[Rule]] = {}
    for rule in known:
        scopes.setdefault((rule.table_name, rule.partition_column), []).append(rule)
    parts: list[DataFrame] = []
    for (table, part_col), scope_rules in scopes.items():
        df = tables[table]
        day = F.to_date(F.col(part_col)) if part_col else F.lit(None).cast("date")
        scoped = df.withColumn("_day", day)
        single = [r for r in scope_rules if r.check_type != "duplicate_check"]
        if single:
            aggs = [F.count(F.lit(1)).alias("total_rows")]
            for i, rule in enumerate(single):
                col = F.col(f"`{rule.column_name}`")
                if rule.check_type == "null_check":
                    aggs.append(_null_failed(col).alias(f"f{i}"))
                else:
                    floating = isinstance(df.schema[rule.column_name].dataType, (FloatType, DoubleType))
                    aggs.append(_range_failed(col, rule.min_value, rule.max_value, floating).alias(f"f{i}"))
            entries = F.array(*[
                F.struct(F.lit(r.check_name).alias("check_name"), F.col(f"f{i}").cast("bigint").alias("failed_rows"))
                for i, r in enumerate(single)])
            parts.append(scoped.groupBy("_day").agg(*aggs).select(
                "_day", F.lit(table).alias("table_name"), "total_rows", F.inline(entries)))
        for rule in scope_rules:
            if rule.check_type != "duplicate_check":
                continue
            counts = scoped.groupBy("_day", F.col(f"`{rule.column_name}`")).agg(F.count(F.lit(1)).alias("n"))
            dup = counts.groupBy("_day").agg(F.sum("n").cast("bigint").alias("total_rows"),
                                             F.count_if(F.col("n") > 1).cast("bigint").alias("failed_rows"))
            parts.append(dup.select("_day", F.lit(table).alias("table_name"), "total_rows",
                                    F.lit(rule.check_name).alias("check_name"), "failed_rows"))
    if not parts:
        raise ValueError("no rule of a known check type")
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return results.select(
        F.col("_day").alias("partition_date"), "check_name", "table_name", "failed_rows",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        pass_ratio(F.col("total_rows"), F.col("failed_rows")).alias("pass_ratio"),
        utc_literal(now).alias("checked_at"))


def pass_ratio(total: Column, failed: Column) -> Column:
    """(total - failed) / total, and 0 when there are no rows."""
    return F.coalesce(F.try_divide((total - failed).cast("double"), total.cast("double")), F.lit(0.0))


def quality_gate(results: DataFrame, null_threshold: float = 0.1,
                 duplicate_threshold: float = 0.05) -> DataFrame:
    """Pass or fail each null and duplicate result against its threshold."""
    kind = F.regexp_extract(F.col("check_name"), r"^(null_check|duplicate_check)_", 1)
    threshold = F.when(kind == "null_check", F.lit(null_threshold)).when(
        kind == "duplicate_check", F.lit(duplicate_threshold))
    ratio = F.coalesce(F.try_divide(F.col("failed_rows").cast("double"), F.col("total_rows").cast("double")),
                       F.lit(0.0))
    return (results.where(kind != "")
            .select("table_name", "check_name", ratio.alias("failure_ratio"), threshold.alias("threshold"))
            .withColumn("passed", F.col("failure_ratio") <= F.col("threshold")))


def results_trend(log_rows: DataFrame, n: int = 7) -> DataFrame:
    """Every logged run with its change since the check's run before, and the mean ratio of its last ``n`` runs."""
    runs = Window.partitionBy("table_name", "check_name").orderBy("checked_at", "result_id")
    return log_rows.select(
        "result_id", "table_name", "check_name", "partition_date", "checked_at", "pass_ratio",
        (F.col("pass_ratio") - F.lag("pass_ratio").over(runs)).alias("change"),
        F.avg("pass_ratio").over(runs.rowsBetween(1 - n, 0)).alias("recent_pass_ratio"))


RESULTS_TREND_SQL = """
SELECT result_id, table_name, check_name, partition_date, checked_at, pass_ratio,
  pass_ratio - LAG(pass_ratio) OVER runs AS change,
  AVG(pass_ratio) OVER (PARTITION BY table_name, check_name ORDER BY checked_at, result_id ROWS 6 PRECEDING) AS recent_pass_ratio
FROM dq_result_log WINDOW runs AS (PARTITION BY table_name, check_name ORDER BY checked_at, result_id)
"""
