"""Running totals over very large ordered row sets.

A cumulative sum "within each year, in date order" written as one window per
year puts a whole year of rows into a single task.  Here the rows are instead
range-partitioned on the ordering key into balanced slices, each slice
computes its own running sum, and a small table of per-slice totals supplies
the offset each slice starts from.  Equal ordering keys always fall in the
same slice, so ties stay together.

The sliced rows are written once to the shared checkpoint folder.  Range bounds
are sampled, so slicing anew for the totals could cut the rows elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import scratch_path


def running_sum(df: DataFrame, value: str, group: str, order: list[str],
                out: str = "running_total", slices: int | None = None,
                split_ties: bool = True) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``group`` up to this row.

    Rows are ordered by ``group`` then ``order``; the sum is null while every
    value so far is null, as a SQL running sum is.  ``slices`` is the number
    of range partitions (default: the session's shuffle partition count).

    With ``split_ties`` (for inputs whose rows equal in ``order`` are
    interchangeable) a row-position tiebreak is appended to the ordering, so a
    large group of equal keys, such as many copies of one order, is spread
    over several slices instead of landing in one.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        order = [*order, "_tie"]
    keys = [group, *order]
    sliced = (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
              .withColumn("_slice", F.spark_partition_id()))
    path = scratch_path(spark, "running-sum")
    sliced.write.parquet(path)
    sliced = spark.read.schema(sliced.schema).parquet(path)

    # Totals per (slice, group): one row per slice and group, tiny at any scale.
    totals = sliced.groupBy("_slice", group).agg(
        F.sum(value).alias("_slice_sum"), F.count(value).alias("_slice_n"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", group,
        F.sum("_slice_sum").over(before).alias("_offset"),
        F.sum("_slice_n").over(before).alias("_offset_n"))

    within = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ran = sliced.withColumn("_run", F.sum(value).over(within)) \
                .withColumn("_run_n", F.count(value).over(within))
    # The offsets table has one row per slice and group, so its size is bounded
    # by the slice count plus the number of groups and is safe to broadcast.
    small = F.broadcast(offsets.withColumnsRenamed({"_slice": "_o_slice", group: "_o_group"}))
    joined = ran.join(small, (F.col("_slice") == F.col("_o_slice"))
                      & F.col(group).eqNullSafe(F.col("_o_group")), "left") \
                .drop("_o_slice", "_o_group")
    total = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_run"), F.lit(0))
    seen = F.coalesce(F.col("_offset_n"), F.lit(0)) + F.col("_run_n")
    return joined.withColumn(out, F.when(seen > 0, total)) \
                 .drop("_slice", "_run", "_run_n", "_offset", "_offset_n", "_tie")
