"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_dir
from tidewater.sources.tables import landed_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents: ``doc_id, text, lang, source, n_chars``."""
    return landed_table(spark, data_dir, "documents")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder, and read back.

    Later steps start from the files: nothing before them runs again, also
    after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
