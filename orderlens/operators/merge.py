"""Keyed merges into a current-state Parquet table.

A current-state table shows one row per key.  It is stored in a few parts, each
with one row per key.  A batch is merged with the parts that are no larger than
what it has gathered so far, smallest first, and the result is a new part.  So
every part is larger than all smaller ones together: there are about as many as
the table's size can be halved, and a row is written again only when its part
at least doubles.  Many small batches therefore cost little more than one large
one.  Reading the table merges the parts that are left.

The merge is idempotent and order-free when the chooser is (the latest
version wins, or rows sharing a key are identical copies): re-applying a
batch, or applying batches in any order, yields the same rows.  The merged
parts are replaced in one step at the end, so a merge that fails leaves
the table as it was and is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.switched_table import newest_version, read_partitions, replace_partitions

Chooser = Callable[[DataFrame], DataFrame]
PART = "part"


def merge_into(spark: SparkSession, batch: DataFrame, path: str, choose: Chooser) -> None:
    """Merge ``batch`` into the current-state table at ``path``.

    ``choose`` reduces rows that share a key to one row and must keep every
    column it is given.
    """
    gathered = batch.count()
    if not gathered:
        return
    version, parts = newest_version(spark, path)
    # One row per part; counting reads no columns.
    sizes = read_partitions(spark, path, batch.schema, PART).groupBy(PART).count().collect() if parts else []
    absorbed = []
    for part, size in sorted(sizes, key=lambda row: row[1]):
        if size > gathered:
            break
        absorbed.append(part)
        gathered += size
    if absorbed:
        batch = read_partitions(spark, path, batch.schema, PART, only=absorbed).drop(PART).unionByName(batch)
    name = str(version + 1)
    replace_partitions(choose(batch).withColumn(PART, F.lit(name)), path, PART, [name], absorbed)


def read_current(spark: SparkSession, path: str, schema: T.StructType, choose: Chooser) -> DataFrame:
    """The current-state table: one row per key."""
    _, parts = newest_version(spark, path)
    rows = read_partitions(spark, path, schema, PART).drop(PART)
    return choose(rows) if len(parts) > 1 else rows
