"""Ad-hoc SQL over registered tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL text on the session's tables and views; blank text is rejected.

    Named parameters (``:name``) are bound from ``args``. The result stays a
    lazy DataFrame; nothing is collected here. This is not a security
    boundary: grant read-only access through the catalog.
    """
    if sql is None or not sql.strip():
        raise ValueError("the SQL text is blank")
    return spark.sql(sql, args=args) if args else spark.sql(sql)
