"""Keeping one version of each keyed row.

Order rows can land more than once: exact re-sent copies and later corrected
versions.  One version per key is picked with ``row_number`` over the key
ordered by landing time, filtered to the first row.  Spark plans this as one
shuffle on the key and one sort, and adds a group limit before the shuffle
that already drops superseded versions map-side.  (An aggregate such as
``max_by`` over a struct of the whole row would fall back to sort-based
aggregation on both sides of the shuffle.)  Keys have no hot values: a key
holds its copies and corrections only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, by: str, latest: bool) -> DataFrame:
    order = F.col(by).desc_nulls_last() if latest else F.col(by).asc_nulls_last()
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_version", F.row_number().over(w)) \
        .filter(F.col("_version") == 1).drop("_version")


def latest_version(df: DataFrame, key: str = "order_id", by: str = "loaded_at") -> DataFrame:
    """One row per key: the version with the greatest ``by``.

    Rows equal in key and ``by`` must be identical copies, so the chosen row's
    content is unique and independent of partitioning.
    """
    return _pick(df, key, by, latest=True)


def first_version(df: DataFrame, key: str = "order_id", by: str = "loaded_at") -> DataFrame:
    """One row per key: the version with the smallest ``by``."""
    return _pick(df, key, by, latest=False)
