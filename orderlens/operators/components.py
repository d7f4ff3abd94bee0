"""Groups of keys that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import scratch_path


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest key of each linked key's group: (key, group).

    Every round gives each key the smallest group among its neighbours, then
    that group's own group, so the number of rounds grows with the logarithm of
    a chain's length.  Rounds are written to the shared checkpoint folder, which
    cuts their lineage.
    """
    both = links.select(F.col(left).alias("key"), F.col(right).alias("other"))
    both = _written(both.union(both.select("other", "key")).distinct())
    groups = _written(both.groupBy("key").agg(F.least(F.col("key"), F.min("other")).alias("group")))
    while True:
        beside = both.join(groups.select(F.col("key").alias("other"), F.col("group").alias("near")), "other") \
            .groupBy("key").agg(F.min("near").alias("near"))
        nearer = groups.join(beside, "key").select("key", F.least("group", "near").alias("next"), "group")
        above = groups.select(F.col("key").alias("next"), F.col("group").alias("top"))
        moved = _written(nearer.join(above, "next").select(
            "key", F.least("next", "top").alias("group"), (F.least("next", "top") < F.col("group")).alias("moved")))
        groups = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return groups
