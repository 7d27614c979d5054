"""Invoice medallion: raw lines to bronze, silver and gold tables.

* bronze - every raw line, typed, with event time and day; full refresh into a
  new version folder, then the table is re-pointed at it.
* silver - cleansed lines with calendar parts; replaces only the days present.
* gold   - monthly totals; replaces only the months present.

Each layer is written before the next one reads it, so a failure in a later
layer leaves the earlier ones complete, and a rerun of one layer does not
recompute the others. The layers are plain DataFrame transforms
(``tidewater.operators.invoices``), so they also compose into one lazy plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import invoices
from tidewater.sinks.tables import (
    TableSpec, append_table, declare_table, ensure_database, export_parquet, external_table,
    overwrite_partitions, overwrite_table, replace_declared_table, write_partitioned,
)
from tidewater.sources.files import read_csv_in_blocks


@dataclass(frozen=True)
class MedallionConfig:
    """Where the layers live. ``database`` is created if missing."""

    database: str
    database_location: str | None = None
    bronze: str = "invoice_bronze"
    silver: str = "invoice_silver"
    gold: str = "invoice_gold"
    export_path: str | None = None
    export_table: str = "invoice_gold_export"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def bronze_spec(cfg: MedallionConfig) -> TableSpec:
    return TableSpec(cfg.table(cfg.bronze), invoices.BRONZE_COLUMNS + invoices.EXACT_PRICE, ("partition_date",),
                     comments={"InvoiceTimestamp": "InvoiceDate parsed as dd-MM-yyyy H.mm, UTC"},
                     properties={"layer": "bronze"}, comment="Raw invoice lines, typed")


def silver_spec(cfg: MedallionConfig) -> TableSpec:
    return TableSpec(cfg.table(cfg.silver), invoices.SILVER_COLUMNS + invoices.EXACT_PRICE, ("partition_date",),
                     properties={"layer": "silver"}, comment="Cleansed invoice lines")


def gold_spec(cfg: MedallionConfig) -> TableSpec:
    return TableSpec(cfg.table(cfg.gold), invoices.GOLD_COLUMNS, ("year", "month"),
                     properties={"layer": "gold"}, comment="Monthly invoice totals")


def csv_to_partitioned(raw: DataFrame, dst: str) -> None:
    """Typed lines with event time, written as Parquet with one folder per day.

    Replaces the whole output dataset; lines without a day go to the NULL
    partition folder. Nothing is dropped.
    """
    typed = invoices.type_lines(raw)
    write_partitioned(typed, dst, ["partition_date"])


def load_bronze(spark: SparkSession, raw: DataFrame, cfg: MedallionConfig) -> None:
    """Raw invoice lines, typed, replacing the whole bronze table.

    Each refresh writes a new version folder and then re-points the
    (external) bronze table at it, so a failed refresh leaves the previous
    bronze readable and whole.
    """
    ensure_database(spark, cfg.database, cfg.database_location)
    spec = bronze_spec(cfg)
    replace_declared_table(invoices.type_lines(raw), spark, spec, _versions_root(spark, cfg, cfg.bronze))


def _versions_root(spark: SparkSession, cfg: MedallionConfig, table: str) -> str:
    location = cfg.database_location or spark.catalog.getDatabase(cfg.database).locationUri
    return f"{location.rstrip('/')}/{table}_versions"


def load_silver(spark: SparkSession, cfg: MedallionConfig, days: tuple[str, str] | None = None,
                full_refresh: bool = False) -> None:
    """Cleanse bronze into silver, replacing only the days in the new rows.

    With ``full_refresh``, all of silver is replaced, so days that bronze no
    longer has disappear. Bronze files are split by day already: silver is
    written straight from the scan, without a shuffle.

    ``days`` = (start, end) restricts the refresh to that window of
    ``partition_date``; the filter reaches the bronze scan as a partition
    filter, and days outside the window keep their rows.
    """
    spec = silver_spec(cfg)
    declare_table(spark, spec)
    bronze = spark.table(cfg.table(cfg.bronze))
    if days is not None:
        start, end = days
        bronze = bronze.where(F.col("partition_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    load = overwrite_table if full_refresh and days is None else overwrite_partitions
    load(invoices.cleanse(bronze), spark, spec.name, rebalance=False)


def load_gold(spark: SparkSession, cfg: MedallionConfig, full_refresh: bool = False) -> None:
    """Monthly totals from silver, replacing only the months present, or all with ``full_refresh``.

    Totals are always computed over whole months of silver.
    """
    spec = gold_spec(cfg)
    declare_table(spark, spec)
    silver = spark.table(cfg.table(cfg.silver))
    load = overwrite_table if full_refresh else overwrite_partitions
    load(invoices.monthly_sales(silver), spark, spec.name)


def add_lines(spark: SparkSession, raw: DataFrame, cfg: MedallionConfig) -> None:
    """Add late raw lines to the stored layers.

    Bronze and silver gain the lines; their files of other days stay. Gold
    months are computed again from whole months of silver, but only those that
    gain lines. Lines given twice count twice. If a run stops after bronze has
    the lines, ``load_silver`` and ``load_gold`` bring the other layers up to it.
    """
    typed = invoices.type_lines(raw)
    clean = invoices.cleanse(typed)
    append_table(typed, spark, cfg.table(cfg.bronze))
    append_table(clean, spark, cfg.table(cfg.silver))
    month = F.trunc("partition_date", "month")
    months = [r[0] for r in clean.select(month).distinct().collect()]  # one row a month
    gained = F.coalesce(month.isin([m for m in months if m]), F.lit(None in months))
    overwrite_partitions(invoices.monthly_sales(spark.table(cfg.table(cfg.silver)).where(gained)), spark, cfg.table(cfg.gold))


def monthly_state(spark: SparkSession, cfg: MedallionConfig) -> DataFrame:
    """Each month's number of lines in silver next to its totals in gold; a month that one layer lacks has NULL there."""
    silver = spark.table(cfg.table(cfg.silver)).groupBy("year", "month").agg(F.count("*").alias("silver_lines"))
    gold = spark.table(cfg.table(cfg.gold)).withColumnsRenamed({"year": "y", "month": "m"})
    return (silver.join(gold, F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m")), "full")
            .select(F.coalesce("year", "y").alias("year"), F.coalesce("month", "m").alias("month"), "silver_lines",
                    "total_quantity", "total_revenue", "num_orders"))


def refresh_from_csv(spark: SparkSession, path: str, cfg: MedallionConfig) -> None:
    """Rebuild all layers from a CSV export with a header; what it lacks disappears from each."""
    load_bronze(spark, read_csv_in_blocks(spark, path, invoices.RAW_SCHEMA), cfg)
    load_silver(spark, cfg, full_refresh=True)
    load_gold(spark, cfg, full_refresh=True)


def run_medallion(spark: SparkSession, raw: DataFrame, cfg: MedallionConfig) -> str:
    """Bronze, silver, gold, then a flat Parquet export of gold and an
    external table over it (kept if it exists). Returns the export table."""
    load_bronze(spark, raw, cfg)
    load_silver(spark, cfg)
    load_gold(spark, cfg)
    if cfg.export_path is None:
        raise ValueError("export_path is required to export gold")
    export_parquet(spark, cfg.table(cfg.gold), cfg.export_path)
    name = cfg.table(cfg.export_table)
    external_table(spark, name, cfg.export_path)
    spark.catalog.refreshTable(name)
    return name
