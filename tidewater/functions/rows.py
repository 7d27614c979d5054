"""Keeping rows on an expensive computed condition with one evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows for which ``condition`` holds, projected to ``columns``.

    A ``where`` on a column computed by an expensive expression (a JSON
    parse, a validation verdict) is pushed by the optimizer below the
    projection that computes it, so the expression runs twice per row: once
    to filter and once to project. Emitting the projected row from a
    one-element array only when the condition holds keeps the work to one
    evaluation per row, still inside the JVM and without a shuffle.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
