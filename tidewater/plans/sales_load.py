"""Loading sales orders from typed newline-delimited JSON."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tidewater.operators.sales import SALES_SCHEMA
from tidewater.sinks.tables import TableSpec, declare_table, replace_table_atomically
from tidewater.sources.files import read_ndjson

log = logging.getLogger(__name__)

SALES_COLUMNS = tuple(tuple(part.strip().split(" ", 1)) for part in SALES_SCHEMA.split(","))


def load_ndjson_replace(spark: SparkSession, path: str, table: str, versions_root: str) -> int:
    """Replace ``table`` with the orders in the NDJSON files at ``path``.

    Lines are read with the fixed order schema; a malformed line fails the
    load and the table keeps its previous rows. Returns and logs the row count.
    """
    declare_table(spark, TableSpec(table, SALES_COLUMNS))
    rows = replace_table_atomically(read_ndjson(spark, path, SALES_SCHEMA), spark, table, versions_root)
    log.info("%s now holds %d rows", table, rows)
    return rows
