"""Load history of append-only tables.

Each load stamps its rows with an increasing ``load_id``, so the table's
history is a grouping by that column, and the table as it stood after any
load is a filter on it. This covers append-only tables; rows replaced by an
overwrite cannot be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_history(df: DataFrame, load_col: str = "load_id", partition_col: str = "event_date") -> DataFrame:
    """Per load: rows added, partitions touched, first and last partition."""
    return df.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.count_distinct(partition_col).alias("partitions_touched"),
        F.min(partition_col).alias("first_date"),
        F.max(partition_col).alias("last_date"),
    ).orderBy(F.col(load_col).asc_nulls_first())


def read_as_of(df: DataFrame, load_id: int, load_col: str = "load_id") -> DataFrame:
    """The table as it stood right after load ``load_id``."""
    return df.where(F.col(load_col) <= F.lit(load_id))


LOAD_HISTORY_SQL = """
SELECT load_id, COUNT(*) AS rows_added, COUNT(DISTINCT event_date) AS partitions_touched,
       MIN(event_date) AS first_date, MAX(event_date) AS last_date
FROM event_history GROUP BY load_id ORDER BY load_id
"""

AS_OF_SQL = "SELECT * FROM event_history WHERE load_id <= 2024021501"
