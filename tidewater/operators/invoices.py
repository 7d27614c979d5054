"""Retail invoice lines: typing, cleansing, calendar parts and monthly totals.

Raw lines hold every field as text. ``type_lines`` gives the bronze shape,
``cleanse`` the silver shape and ``monthly_sales`` the gold report. Bad text
becomes NULL rather than failing the job, so one malformed line never stops
a load; silver drops only lines without a usable quantity or price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.money import exact_line_revenue, exact_sum_as_double
from tidewater.functions.parsing import MONEY, digits_int, exact_price, float_or_nan, invoice_time, signed_int

# Raw invoice CSV layout, read by position, every field as text.
RAW_COLUMNS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date",
               "unit_price", "customer_id", "country")
RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])

# Typed (bronze) columns and types.
TYPED_COLUMNS = (
    ("InvoiceNo", "int"), ("StockCode", "string"), ("Description", "string"),
    ("Quantity", "int"), ("InvoiceDate", "string"), ("UnitPrice", "float"),
    ("CustomerID", "string"), ("Country", "string"),
)
# The price as written, for exact sums; kept in the bronze and silver tables beside their own columns.
EXACT_PRICE = (("ExactPrice", MONEY),)
BRONZE_COLUMNS = TYPED_COLUMNS + (("partition_date", "date"), ("InvoiceTimestamp", "timestamp"))
SILVER_COLUMNS = TYPED_COLUMNS + (
    ("InvoiceTimestamp", "timestamp"), ("year", "int"), ("month", "int"), ("day", "int"),
    ("partition_date", "date"),
)
GOLD_COLUMNS = (
    ("year", "int"), ("month", "int"), ("total_quantity", "bigint"),
    ("total_revenue", "double"), ("num_orders", "bigint"),
)


def type_lines(raw: DataFrame) -> DataFrame:
    """Typed invoice lines with event time and day; nothing dropped.

    InvoiceNo is an INT only for all-digit text (cancellations such as
    ``C123`` give NULL); Quantity an INT for signed integer text; UnitPrice a
    FLOAT (``NaN`` kept as NaN); InvoiceTimestamp parses ``dd-MM-yyyy H.mm``.
    """
    ts = invoice_time(F.col("invoice_date"))
    return raw.select(
        digits_int(F.col("invoice_no")).alias("InvoiceNo"),
        F.col("stock_code").alias("StockCode"),
        F.col("description").alias("Description"),
        signed_int(F.col("quantity")).alias("Quantity"),
        F.col("invoice_date").alias("InvoiceDate"),
        float_or_nan(F.col("unit_price")).alias("UnitPrice"),
        F.col("customer_id").alias("CustomerID"),
        F.col("country").alias("Country"),
        exact_price(F.col("unit_price")).alias("ExactPrice"),
        ts.alias("InvoiceTimestamp"),
        F.to_date(ts).alias("partition_date"),
    )


def drop_null_rows(df: DataFrame, cols: tuple[str, ...] = ("Quantity", "UnitPrice")) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or NaN. Zero and negatives stay."""
    return df.dropna(subset=list(cols))


def keep_castable(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Keep rows whose values cast to the given types; column types unchanged."""
    cond = F.lit(True)
    for col, typ in types.items():
        cond = cond & F.col(col).try_cast(typ).isNotNull()
    return df.where(cond)


def with_calendar_parts(df: DataFrame, ts_col: str = "InvoiceTimestamp") -> DataFrame:
    """Add INT ``year``, ``month`` and ``day`` of a timestamp."""
    ts = F.col(ts_col)
    return (df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))
            .withColumn("day", F.dayofmonth(ts)))


def cleanse(bronze: DataFrame) -> DataFrame:
    """Silver lines: usable quantity and price, plus calendar parts.

    Lines with a NULL invoice number or time stay; nothing is deduplicated.
    """
    clean = keep_castable(drop_null_rows(bronze), {"Quantity": "int", "UnitPrice": "double"})
    parts = with_calendar_parts(clean)
    return parts.select(*[c for c, _ in SILVER_COLUMNS + EXACT_PRICE])


def monthly_sales(silver: DataFrame) -> DataFrame:
    """Gold: per year and month, total quantity, exact revenue and line count.

    ``num_orders`` counts lines with a non-NULL invoice number, not distinct
    invoices (see ``monthly_unique_orders``). Aggregation is partial per
    task, so only one row per month and task is shuffled.
    """
    return silver.groupBy("year", "month").agg(
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        exact_sum_as_double(exact_line_revenue(F.col("ExactPrice"), F.col("Quantity"))).alias("total_revenue"),
        F.count("InvoiceNo").alias("num_orders"),
    )


def monthly_unique_orders(silver: DataFrame) -> DataFrame:
    """Monthly totals counting distinct invoice numbers."""
    return silver.groupBy("year", "month").agg(
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        exact_sum_as_double(exact_line_revenue(F.col("ExactPrice"), F.col("Quantity"))).alias("total_revenue"),
        F.count_distinct("InvoiceNo").alias("unique_orders"),
    )


def monthly_report(gold: DataFrame) -> DataFrame:
    """The gold columns, newest month first; the NULL month last."""
    return gold.select(*[c for c, _ in GOLD_COLUMNS]).orderBy(
        F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last())


def reconcile_gold(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare gold totals with totals recomputed from silver, per month.

    Both sides are reduced to one row per month and combined by a grouping
    on (year, month), which also pairs the NULL month; no join is needed.
    """
    recomputed = silver.groupBy("year", "month").agg(
        F.sum("Quantity").cast("bigint").alias("silver_quantity"),
        exact_sum_as_double(exact_line_revenue(F.col("ExactPrice"), F.col("Quantity"))).alias("silver_revenue"),
    ).select("year", "month", "silver_quantity", F.lit(None).cast("bigint").alias("gold_quantity"),
             "silver_revenue", F.lit(None).cast("double").alias("gold_revenue"), F.lit(1).alias("in_silver"),
             F.lit(0).alias("in_gold"))
    stored = gold.select(
        "year", "month", F.lit(None).cast("bigint").alias("silver_quantity"),
        F.col("total_quantity").cast("bigint").alias("gold_quantity"),
        F.lit(None).cast("double").alias("silver_revenue"),
        F.col("total_revenue").cast("double").alias("gold_revenue"), F.lit(0).alias("in_silver"),
        F.lit(1).alias("in_gold"))
    both = recomputed.unionByName(stored).groupBy("year", "month").agg(
        F.max("silver_quantity").alias("silver_quantity"), F.max("gold_quantity").alias("gold_quantity"),
        F.max("silver_revenue").alias("silver_revenue"), F.max("gold_revenue").alias("gold_revenue"),
        F.max("in_silver").alias("in_silver"), F.max("in_gold").alias("in_gold"))
    agree = (
        (F.col("in_silver") == 1) & (F.col("in_gold") == 1)
        & F.col("silver_quantity").eqNullSafe(F.col("gold_quantity"))
        & F.col("silver_revenue").eqNullSafe(F.col("gold_revenue"))
    )
    return both.select("year", "month", "silver_quantity", "gold_quantity", "silver_revenue",
                       "gold_revenue", agree.alias("matches"))


def last_sale_prices(added: DataFrame, lines: DataFrame) -> DataFrame:
    """Each added line with the last price its product was sold at before.

    Both are raw lines. Returns ``invoice_no, stock_code, added_at, unit_price,
    last_price, last_sold_at``, one row per added line. Of several lines at one
    time, the highest price counts; only numeric prices above 0 do.

    Sales and added lines are reduced to one row per product and minute before
    they are put in order, so a product with very many lines is no more rows than
    there are minutes.
    """
    number = F.when(float_or_nan(F.col("unit_price")).isNotNull(), F.trim("unit_price").try_cast("double"))
    price = F.when(~F.isnan(number), number)
    sold = (lines.select("stock_code", invoice_time(F.col("invoice_date")).alias("at"), price.alias("price")).where("at is not null and price > 0")
            .groupBy("stock_code", "at").agg(F.max("price").alias("price")))
    asked = added.select("invoice_no", "stock_code", invoice_time(F.col("invoice_date")).alias("added_at"), price.alias("unit_price"))
    times = asked.where("added_at is not null").select("stock_code", F.col("added_at").alias("at"), F.lit(None).cast("double").alias("price")).distinct()
    before = Window.partitionBy("stock_code").orderBy(F.unix_seconds("at")).rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("price").isNotNull(), F.struct("at", "price"))).over(before)
    found = (sold.union(times).withColumn("last", last).where("price is null and last is not null")
             .select("stock_code", F.col("at").alias("added_at"), F.col("last.price").alias("last_price"), F.col("last.at").alias("last_sold_at")))
    return asked.join(found, ["stock_code", "added_at"], "left").select("invoice_no", "stock_code", "added_at", "unit_price", "last_price", "last_sold_at")


def late_lines(raw: DataFrame, days_before: int = 7) -> DataFrame:
    """Per month, the lines dated more than ``days_before`` days before their invoice.

    An invoice has the date of most of its lines; of equally common dates,
    the latest. Lines are counted per invoice and date first, so an invoice
    with very many lines is a few rows from there on.
    """
    day = F.to_date(invoice_time(F.col("invoice_date")))
    lines = (raw.where("invoice_no is not null").select("invoice_no", day.alias("day")).where("day is not null")
             .groupBy("invoice_no", "day").agg(F.count("*").alias("n")))
    dates = lines.groupBy("invoice_no").agg(F.max_by("day", F.struct("n", "day")).alias("invoice_day"))
    late = F.date_diff("invoice_day", "day") > days_before
    return lines.join(dates, "invoice_no").groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("n").alias("total_lines"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_lines"),
        F.count_distinct(F.when(late, F.col("invoice_no"))).alias("late_invoices"))


LATE_LINES_SQL = """
WITH lines AS (
  SELECT invoice_no, CAST(TRY_STRPTIME(invoice_date, '%d-%m-%Y %H.%M') AS DATE) AS day
  FROM (SELECT invoice_no, invoice_date FROM invoice_lines UNION ALL SELECT invoice_no, invoice_date FROM invoice_additions)
  WHERE invoice_no IS NOT NULL AND regexp_full_match(invoice_date, '\\d\\d-\\d\\d-\\d{4} \\d\\d?\\.\\d\\d')),
ranked AS (
  SELECT invoice_no, day, ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY COUNT(*) DESC, day DESC) AS place
  FROM lines WHERE day IS NOT NULL GROUP BY invoice_no, day)
SELECT YEAR(l.day) AS year, MONTH(l.day) AS month, COUNT(*) AS total_lines,
  COUNT(*) FILTER (r.day - l.day > 7) AS late_lines, COUNT(DISTINCT l.invoice_no) FILTER (r.day - l.day > 7) AS late_invoices
FROM lines l JOIN ranked r ON l.invoice_no = r.invoice_no AND r.place = 1 WHERE l.day IS NOT NULL GROUP BY 1, 2
"""


# DuckDB statements that state what the invoice reports return, over the raw
# ``invoice_lines`` table; tests compare the Spark jobs with them.
TYPED_INVOICE_LINES_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(invoice_no, '[0-9]+') THEN TRY_CAST(invoice_no AS INTEGER) END AS InvoiceNo,
  stock_code AS StockCode, description AS Description,
  CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS Quantity,
  invoice_date AS InvoiceDate,
  TRY_CAST(unit_price AS FLOAT) AS UnitPrice,
  customer_id AS CustomerID, country AS Country,
  CASE WHEN regexp_full_match(invoice_date, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}\.[0-9]{2}')
       THEN try_strptime(invoice_date, '%d-%m-%Y %H.%M') END AS InvoiceTimestamp,
  TRY_CAST(unit_price AS DECIMAL(27,10)) AS exact_price
FROM invoice_lines
"""

SILVER_INVOICE_LINES_SQL = f"""
SELECT *, CAST(year(InvoiceTimestamp) AS INTEGER) AS year, CAST(month(InvoiceTimestamp) AS INTEGER) AS month
FROM ({TYPED_INVOICE_LINES_SQL}) t
WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)
"""

MONTHLY_SALES_SQL = f"""
SELECT year, month, CAST(SUM(Quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(Quantity * exact_price) AS DOUBLE) AS total_revenue,
       COUNT(InvoiceNo) AS num_orders
FROM ({SILVER_INVOICE_LINES_SQL}) s
GROUP BY year, month
"""

# The state of the layers once ``invoice_additions`` is added.
MONTHLY_STATE_WITH_ADDITIONS_SQL = f"""
WITH invoice_lines AS (SELECT * FROM main.invoice_lines UNION ALL SELECT * FROM main.invoice_additions)
SELECT year, month, COUNT(*) AS silver_lines, CAST(SUM(Quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(Quantity * exact_price) AS DOUBLE) AS total_revenue, COUNT(InvoiceNo) AS num_orders
FROM ({SILVER_INVOICE_LINES_SQL}) s
GROUP BY year, month
"""

MONTHLY_UNIQUE_ORDERS_SQL = f"""
SELECT year, month, CAST(SUM(Quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(Quantity * exact_price) AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT InvoiceNo) AS unique_orders
FROM ({SILVER_INVOICE_LINES_SQL}) s
GROUP BY year, month
"""

MONTHLY_REPORT_SQL = f"""
SELECT * FROM ({MONTHLY_SALES_SQL}) g ORDER BY year DESC NULLS LAST, month DESC NULLS LAST
"""

BRONZE_INVOICE_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CAST(InvoiceTimestamp AS DATE) AS partition_date, InvoiceTimestamp
FROM ({TYPED_INVOICE_LINES_SQL}) t
"""

DAILY_INVOICE_PARQUET_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       InvoiceTimestamp, CAST(InvoiceTimestamp AS DATE) AS partition_date
FROM ({TYPED_INVOICE_LINES_SQL}) t
"""

SILVER_TABLE_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       InvoiceTimestamp, year, month, CAST(day(InvoiceTimestamp) AS INTEGER) AS day,
       CAST(InvoiceTimestamp AS DATE) AS partition_date
FROM ({SILVER_INVOICE_LINES_SQL}) s
"""

DAILY_PARTITION_COUNTS_SQL = f"""
SELECT CAST(InvoiceTimestamp AS DATE) AS partition_date, COUNT(*) AS row_count
FROM ({TYPED_INVOICE_LINES_SQL}) t GROUP BY 1
"""

GOLD_SILVER_RECONCILIATION_SQL = f"""
SELECT year, month, total_quantity AS silver_quantity, total_quantity AS gold_quantity,
       total_revenue AS silver_revenue, total_revenue AS gold_revenue, TRUE AS matches
FROM ({MONTHLY_SALES_SQL}) g
"""
