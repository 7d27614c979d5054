"""Declared tables and the ways rows are loaded into them.

Loading modes:

* ``overwrite_table``      - full refresh of the whole table.
* ``overwrite_partitions`` - replace only the partitions present in the new rows.
* ``append_table``         - add rows by column name, no deduplication.
* ``append_evolving``      - append, first adding any new columns (additive only).

Partitioned writes are preceded by a ``rebalance`` hint on the partition
columns: adaptive execution then sizes the write tasks and splits a
partition value that holds a large share of the rows over several tasks,
instead of sending it all to one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidewater.session import session_conf


@dataclass(frozen=True)
class TableSpec:
    """A declared table: ``db.table``, typed columns, partitions, properties."""

    name: str
    columns: tuple[tuple[str, str], ...]
    partition_by: tuple[str, ...] = ()
    comments: dict[str, str] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)
    comment: str | None = None

    @property
    def database(self) -> str | None:
        return self.name.rsplit(".", 1)[0] if "." in self.name else None

    def ddl_columns(self) -> str:
        parts = []
        for col, typ in self.columns:
            text = f"`{col}` {typ}"
            if col in self.comments:
                text += " COMMENT '" + self.comments[col].replace("'", "\\'") + "'"
            parts.append(text)
        return ", ".join(parts)

    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def declare_table(spark: SparkSession, spec: TableSpec, location: str | None = None) -> None:
    """Create the database and the table if they are missing. Keeps an existing table."""
    if spec.database:
        ensure_database(spark, spec.database)
    sql = f"CREATE TABLE IF NOT EXISTS {spec.name} ({spec.ddl_columns()}) USING parquet"
    if spec.comment:
        sql += " COMMENT '" + spec.comment.replace("'", "\\'") + "'"
    if spec.partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_by) + ")"
    if spec.properties:
        sql += " TBLPROPERTIES (" + ", ".join(f"'{k}'='{v}'" for k, v in spec.properties.items()) + ")"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def conform(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Select the table's columns by name, in table order, cast to its types.

    Columns the rows lack are filled with NULL; extra columns are dropped.
    """
    target = spark.table(table).schema
    have = set(df.columns)
    cols = []
    for f in target.fields:
        value = F.col(f"`{f.name}`") if f.name in have else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _balanced(df: DataFrame, by: list[str]) -> DataFrame:
    return df.hint("rebalance", *by) if by else df


def overwrite_table(df: DataFrame, spark: SparkSession, table: str, rebalance: bool = True) -> None:
    """Full refresh: replace every row of the table, all partitions included."""
    rows = _balanced(conform(df, spark, table), _partition_columns(spark, table) if rebalance else [])
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        rows.write.insertInto(table, overwrite=True)


def overwrite_partitions(df: DataFrame, spark: SparkSession, table: str, rebalance: bool = True) -> int:
    """Replace only the partitions present in ``df``; other partitions stay.

    Returns the rows written, observed during the write. The write option
    for dynamic overwrite is ignored by ``insertInto`` on catalog tables,
    which would wipe the other partitions; the session setting is what
    takes effect, so it is set around the write. Without ``rebalance``, rows
    are written as they are split already.
    """
    seen = Observation("overwrite_partitions")
    rows = _balanced(conform(df, spark, table), _partition_columns(spark, table) if rebalance else [])
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=True)
    return int(seen.get.get("rows", 0))


def append_table(df: DataFrame, spark: SparkSession, table: str) -> int:
    """Append rows by column name, without deduplication; returns rows added.

    The count is observed during the write, so it costs no second pass.
    Empty input adds nothing.
    """
    seen = Observation("append")
    # Observe above the rebalance: adaptive execution may replace an empty
    # shuffle below it, which would drop an observation placed there.
    rows = _balanced(conform(df, spark, table), _partition_columns(spark, table))
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(seen.get.get("rows", 0))


def append_evolving(df: DataFrame, spark: SparkSession, table: str) -> int:
    """Append rows that may carry new columns.

    New columns are added to the table first (additive only; existing
    columns keep name and type), so rows written before read them as NULL.
    """
    existing = {f.name for f in spark.table(table).schema.fields}
    new_fields = [f for f in df.schema.fields if f.name not in existing]
    if new_fields:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    return append_table(df, spark, table)


def insert_rows(spark: SparkSession, table: str, rows: list[tuple]) -> int:
    """Append literal rows, in table order, converted from their text to the table's types.

    A value that doesn't convert fails the insert and changes nothing.
    """
    fields = spark.table(table).schema.fields
    text = spark.createDataFrame([tuple(None if v is None else str(v) for v in row) for row in rows],
                                 ", ".join(f"`{f.name}` string" for f in fields))
    def converted(name: str, kind: DataType) -> Column:
        value = F.col(f"`{name}`").try_cast(kind)
        bad = F.raise_error(F.concat(F.lit(f"{name} can't hold "), F.col(f"`{name}`"))).cast(kind)
        return F.when(F.col(f"`{name}`").isNotNull() & value.isNull(), bad).otherwise(value).alias(name)
    return append_table(text.select(*(converted(f.name, f.dataType) for f in fields)), spark, table)


def table_row_count(spark: SparkSession, table: str) -> int:
    """Rows in a table; used to report a table's size after a load."""
    return spark.table(table).count()


def write_partitioned(df: DataFrame, path: str, by: list[str] | tuple[str, ...]) -> None:
    """Replace the whole dataset at ``path`` with Hive-partitioned Parquet.

    NULL partition values get their own folder.
    """
    _balanced(df, list(by)).write.mode("overwrite").partitionBy(*by).parquet(path)


def export_parquet(spark: SparkSession, table: str, path: str) -> None:
    """Overwrite a flat Parquet copy of a table; partition columns become file columns."""
    spark.table(table).write.mode("overwrite").parquet(path)


def external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register Parquet files in place as a table; keeps an existing definition."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")


def external_partitioned_table(spark: SparkSession, name: str, path: str, columns: str,
                               partition_columns: str) -> None:
    """Register Hive-partitioned Parquet in place with typed partition columns.

    ``columns`` and ``partition_columns`` are DDL lists, e.g.
    ``"a INT, b STRING"`` and ``"partition_date DATE"``. Partitions are
    discovered from the folders before the table is queried.
    """
    part_names = ", ".join(p.strip().split()[0] for p in partition_columns.split(","))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {partition_columns}) USING parquet "
        f"PARTITIONED BY ({part_names}) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)


def replace_table_atomically(df: DataFrame, spark: SparkSession, table: str, versions_root: str) -> int:
    """Replace a table's rows so that a failed load leaves it unchanged.

    The new rows are written to a new version folder first; only when that
    write has committed is the table pointed at it. A load that fails (for
    example on a malformed input line) never touches the current version.
    Returns the number of rows loaded, observed during the write.
    """
    seen = Observation("replace")
    rows = conform(df, spark, table).observe(seen, F.count(F.lit(1)).alias("rows"))
    target = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return int(seen.get.get("rows", 0))


def replace_declared_table(df: DataFrame, spark: SparkSession, spec: TableSpec, versions_root: str) -> int:
    """Full refresh of a declared, partitioned or flat table that a failed load cannot damage.

    The rows are written, conformed to the declared columns, to a new
    version folder below ``versions_root``. Only after that write has
    committed is the table re-pointed: its external definition is replaced
    by one over the new folder and the partitions are discovered. A load
    that fails leaves the current version and its definition untouched.
    Earlier version folders stay in place. Returns the rows written.

    The table must be external (or missing); a managed table is refused,
    as dropping it would delete its files.
    """
    if spark.catalog.tableExists(spec.name):
        kind = spark.catalog.getTable(spec.name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{spec.name} is {kind}; a versioned refresh needs an external table")
    target = f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    typed = df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in spec.columns])
    seen = Observation("refresh")
    rows = _balanced(typed, list(spec.partition_by)).observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.mode("errorifexists")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(target)
    spark.sql(f"DROP TABLE IF EXISTS {spec.name}")
    declare_table(spark, spec, location=target)
    if spec.partition_by:
        spark.catalog.recoverPartitions(spec.name)
    spark.catalog.refreshTable(spec.name)
    return int(seen.get.get("rows", 0))
