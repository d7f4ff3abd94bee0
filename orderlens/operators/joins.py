"""Join helpers for facts and dimensions.

Orders and shipments are both fact tables, so they are joined by a shuffle on
``order_id``.  Before that shuffle each side is reduced to one row per
distinct (order_id, needed columns) with a row count: re-sent copies collapse
map-side, so even an order whose copies make up a large share of all rows
arrives at the join as a single weighted row.  A measure over every
(order row, shipment row) pair is then a sum weighted by the product of the
two counts, which is exact.  Dimension tables carry no hints: Spark broadcasts
them by their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import delivered

PAIR_WEIGHT = "_pairs"


def weighted_delivered_pairs(orders: DataFrame, shipments: DataFrame,
                             order_cols: list[str], shipment_cols: list[str]) -> DataFrame:
    """Distinct (Delivered order row, shipment row) combinations with their pair count.

    The ``_pairs`` column holds how many (order row, shipment row) pairs each
    output row stands for; aggregate with :func:`pairs_count`,
    :func:`pairs_sum` and :func:`pairs_count_if`.
    """
    o_cols = [c for c in order_cols if c != "order_id"]
    s_cols = [c for c in shipment_cols if c != "order_id"]
    left = delivered(orders).groupBy("order_id", *o_cols).agg(F.count(F.lit(1)).alias("_w_o"))
    right = shipments.filter(F.col("order_id").isNotNull()) \
        .groupBy("order_id", *s_cols).agg(F.count(F.lit(1)).alias("_w_s"))
    return left.join(right, "order_id") \
        .withColumn(PAIR_WEIGHT, F.col("_w_o") * F.col("_w_s")).drop("_w_o", "_w_s")


def pairs_count() -> F.Column:
    """Number of pairs."""
    return F.sum(PAIR_WEIGHT)


def pairs_count_if(condition: F.Column) -> F.Column:
    """Number of pairs where ``condition`` is true."""
    return F.coalesce(F.sum(F.when(condition, F.col(PAIR_WEIGHT))), F.lit(0)).cast("bigint")


def pairs_nonnull(c: F.Column) -> F.Column:
    """Number of pairs where ``c`` is not null."""
    return pairs_count_if(c.isNotNull())


def pairs_sum(c: F.Column) -> F.Column:
    """Sum of ``c`` over all pairs (null over no values)."""
    return F.sum(c * F.col(PAIR_WEIGHT))
