"""Running sums over slices against one plain window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.running import running_sum


def test_matches_a_plain_window_without_exchange_reuse(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 3).alias("year"), F.pmod(F.xxhash64("id"), F.lit(5000)).alias("day"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 100).alias("amount"), F.lit("x").alias("extra"), "id")
    plain = Window.partitionBy("year").orderBy("day", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = {(r.id, r.total) for r in rows.withColumn("total", F.sum("amount").over(plain)).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = running_sum(rows, "amount", "year", ["day", "id"], out="total", slices=9)
        assert {(r.id, r.total) for r in found.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
