"""The current-orders table: the latest landed version of every order.

Landed order rows include re-sent copies and later corrections.  Merging a
batch keeps, per order_id, the version with the greatest ``loaded_at``; an
older version never replaces a newer one, so batches may be re-applied or
applied out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.merge import merge_into, read_current
from orderlens.operators.versions import latest_version
from orderlens.session import scratch_path
from orderlens.sources.tables import ORDER_RECORDS, Tables

ORDER_COLUMNS = ORDER_RECORDS.names


def upsert_orders(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge landed order rows into the current-orders table at ``path``."""
    merge_into(spark, batch.select(*ORDER_COLUMNS), path, latest_version)


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    return read_current(spark, path, ORDER_RECORDS, latest_version)


def order_upsert_merge(t: Tables, path: str | None = None) -> DataFrame:
    """Merge all landed order rows into a fresh current-orders table and read it back."""
    spark = t.orders.sparkSession
    target = path or scratch_path(spark, "current-orders")
    upsert_orders(spark, t.orders, target)
    return current_orders(spark, target)


ORDER_UPSERT_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_records)
WHERE rn = 1
"""
