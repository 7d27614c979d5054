"""Revenue arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.parsing import MONEY


def line_revenue(price: Column, quantity: Column) -> Column:
    """Unit price times quantity; NULL when either is NULL."""
    return price * quantity


def exact_line_revenue(exact_price: Column, quantity: Column) -> Column:
    """Quantity times the price as a decimal.

    Summing decimals gives the same total in any row order, which a FLOAT or
    DOUBLE sum does not.
    """
    return quantity.cast("decimal(10,0)") * exact_price


def exact_sum_as_double(revenue: Column) -> Column:
    """Sum exact decimal revenue, then report it as DOUBLE."""
    return F.sum(revenue).cast("double")


__all__ = ["MONEY", "line_revenue", "exact_line_revenue", "exact_sum_as_double"]
