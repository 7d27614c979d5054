"""Invoice medallion jobs against DuckDB statements of the same reports."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tidewater import jobs
from tidewater.operators import invoices


@pytest.mark.parametrize("job, sql, ordered", [
    (jobs.invoice_gold_load, invoices.MONTHLY_SALES_SQL, False),
    (jobs.invoice_monthly_report, invoices.MONTHLY_REPORT_SQL, True),
    (jobs.invoice_monthly_unique_orders, invoices.MONTHLY_UNIQUE_ORDERS_SQL, False),
    (jobs.invoice_medallion_run, invoices.MONTHLY_SALES_SQL, False),
    (jobs.invoice_gold_silver_reconciliation, invoices.GOLD_SILVER_RECONCILIATION_SQL, False),
    (jobs.invoice_partition_counts, invoices.DAILY_PARTITION_COUNTS_SQL, False),
    (jobs.invoice_bronze_load, invoices.BRONZE_INVOICE_LINES_SQL, False),
    (jobs.invoice_csv_to_daily_parquet, invoices.DAILY_INVOICE_PARQUET_SQL, False),
    (jobs.invoice_silver_load, invoices.SILVER_TABLE_SQL, False),
    (jobs.invoice_silver_partition_rerun, invoices.SILVER_TABLE_SQL, False),
])
def test_invoice_jobs_match_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("job, sql, ordered", [
    (jobs.invoice_monthly_report, invoices.MONTHLY_REPORT_SQL, True),
    (jobs.invoice_monthly_unique_orders, invoices.MONTHLY_UNIQUE_ORDERS_SQL, False),
    (jobs.invoice_bronze_load, invoices.BRONZE_INVOICE_LINES_SQL, False),
    (jobs.invoice_additions_load, invoices.MONTHLY_STATE_WITH_ADDITIONS_SQL, False),
])
def test_invoice_jobs_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered)
