"""Products that customers often buy together."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SET_COLUMNS = "products string, size int, invoices bigint, support double"


def invoice_products(lines: DataFrame) -> DataFrame:
    """The products of each invoice, once each: ``invoice_no, stock_code``.

    Lines without an invoice number, and returns and other lines whose
    quantity is no whole number above 0, don't count.
    """
    bought = F.col("quantity").rlike(r"\A[0-9]+\z") & F.col("quantity").rlike("[1-9]")
    return lines.where(F.col("invoice_no").isNotNull() & bought).select("invoice_no", "stock_code").distinct()


def frequent_sets(bought: DataFrame, support: str = "0.02") -> DataFrame:
    """All sets of two or more products on at least a share ``support`` of the invoices.

    ``bought`` is read several times, so pass a stored table. Only products that
    are frequent by themselves can be in such a set. An invoice is reduced to these
    before it becomes one row, so the longest invoice stays small. Their number is
    bounded by the mean size of an invoice over ``support``.
    """
    invoices = bought.select("invoice_no").distinct().count()
    least = max(1, ceil(Fraction(support) * invoices))
    frequent = bought.groupBy("stock_code").count().where(F.col("count") >= least)
    baskets = bought.join(frequent, "stock_code", "left_semi").groupBy("invoice_no").agg(F.collect_set("stock_code").alias("items"))
    n_baskets = baskets.count()
    if not n_baskets:
        return bought.sparkSession.createDataFrame([], SET_COLUMNS)
    # Half an invoice less than the least number, so that no rounding excludes a set that just reaches it.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n_baskets).fit(baskets.select("items")).freqItemsets
    return (sets.where(F.size("items") > 1)
            .select(F.array_join(F.sort_array("items"), ",").alias("products"), F.size("items").alias("size"),
                    F.col("freq").alias("invoices"), (F.col("freq") / F.lit(invoices)).alias("support")))
