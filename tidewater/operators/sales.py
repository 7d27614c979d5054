"""Sales questions over order lines.

Line revenue is ``price * quantity``; NULL when either is NULL, and sums
skip NULLs. Every stored line counts, repeated lines included. Text compares
exactly unless a function says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import line_revenue

SALES_SCHEMA = ("order_id string, customer_name string, product string, quantity bigint, "
                "price double, order_date date, region string")


def _revenue():
    return line_revenue(F.col("price"), F.col("quantity"))


def orders_in_region(sales: DataFrame, region: str) -> DataFrame:
    """All order lines of one region (exact match; NULL never matches)."""
    return sales.where(F.col("region") == F.lit(region))


def revenue_by(sales: DataFrame, dims: list[str] | tuple[str, ...] = ("region",)) -> DataFrame:
    """Total revenue per group; NULL is a group; NULL when a group has no revenue."""
    return sales.groupBy(*dims).agg(F.sum(_revenue()).alias("total_revenue"))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def revenue_in_month(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Revenue of one calendar month; a date range the Parquet scan can use."""
    start, end = month_bounds(year, month)
    in_month = sales.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return in_month.agg(F.sum(_revenue()).alias("total_revenue")).select(
        F.lit(year).cast("int").alias("year"), F.lit(month).cast("int").alias("month"), "total_revenue")


def unique_customers(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL customer names (case-sensitive)."""
    return sales.agg(F.count_distinct("customer_name").alias("unique_customers"))


def normalised_name(col):
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def units_sold(sales: DataFrame, product: str) -> DataFrame:
    """Units of a product, matching its name ignoring case and outer spaces; 0 if none."""
    want = product.strip().lower()
    hit = sales.where(normalised_name(F.col("product")) == F.lit(want))
    return hit.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold")).select(
        F.lit(product).alias("product"), "units_sold")


def average_order_value(sales: DataFrame) -> DataFrame:
    """Revenue over the number of distinct orders; NULL without orders."""
    agg = sales.agg(F.sum(_revenue()).alias("total_revenue"),
                    F.count_distinct("order_id").alias("orders"))
    return agg.withColumn("average_order_value",
                          F.try_divide(F.col("total_revenue"), F.col("orders").cast("double")))


def top_customers(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k customers with the most revenue; ties by name."""
    named = sales.where(F.col("customer_name").isNotNull())
    totals = revenue_by(named, ["customer_name"]).where(F.col("total_revenue").isNotNull())
    return totals.orderBy(F.col("total_revenue").desc(), F.col("customer_name").asc()).limit(k)


def top_region(sales: DataFrame) -> DataFrame:
    """The region with the most revenue; ties by name; no row without revenue."""
    named = sales.where(F.col("region").isNotNull())
    totals = revenue_by(named, ["region"]).where(F.col("total_revenue").isNotNull())
    return totals.orderBy(F.col("total_revenue").desc(), F.col("region").asc()).limit(1)


# DuckDB statements over ``sales_orders`` with the default parameters.
ORDERS_IN_REGION_SQL = "SELECT * FROM sales_orders WHERE region = 'Nordmark'"
REVENUE_BY_REGION_SQL = "SELECT region, SUM(price * quantity) AS total_revenue FROM sales_orders GROUP BY region"
REVENUE_IN_MONTH_SQL = """
SELECT 2024 AS year, 2 AS month, SUM(price * quantity) AS total_revenue FROM sales_orders
WHERE order_date >= DATE '2024-02-01' AND order_date < DATE '2024-03-01'
"""
UNIQUE_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_name) AS unique_customers FROM sales_orders"
UNITS_SOLD_SQL = """
SELECT 'kestrel notebook 14' AS product, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_sold
FROM sales_orders WHERE lower(trim(product)) = 'kestrel notebook 14'
"""
AVERAGE_ORDER_VALUE_SQL = """
SELECT SUM(price * quantity) AS total_revenue, COUNT(DISTINCT order_id) AS orders,
       SUM(price * quantity) / NULLIF(COUNT(DISTINCT order_id), 0) AS average_order_value
FROM sales_orders
"""
TOP_CUSTOMERS_SQL = """
SELECT customer_name, SUM(price * quantity) AS total_revenue FROM sales_orders
WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING SUM(price * quantity) IS NOT NULL
ORDER BY total_revenue DESC, customer_name LIMIT 3
"""
TOP_REGION_SQL = """
SELECT region, SUM(price * quantity) AS total_revenue FROM sales_orders
WHERE region IS NOT NULL GROUP BY region HAVING SUM(price * quantity) IS NOT NULL
ORDER BY total_revenue DESC, region LIMIT 1
"""
