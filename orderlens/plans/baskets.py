"""Products that customers buy on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import delivered
from orderlens.session import scratch_path
from orderlens.sources.tables import Tables


def products_bought_together(t: Tables, per_baskets: int = 10_000) -> DataFrame:
    """Pairs of products found together in at least one of every ``per_baskets`` baskets.

    An order holds one product, so a basket is what one customer bought on one
    day.  A pair can't be more frequent than its products, so rare products are
    left out before baskets are paired up.
    """
    items = delivered(t.orders).filter("customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL") \
        .select("customer_id", "order_date", "product_id").distinct()
    path = scratch_path(t.orders.sparkSession, "baskets")
    items.write.parquet(path)
    items = t.orders.sparkSession.read.schema(items.schema).parquet(path)
    total = items.select("customer_id", "order_date").distinct().agg(F.count(F.lit(1)).alias("total"))
    enough = F.lit(per_baskets) * F.col("n") >= F.col("total")
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).crossJoin(total).filter(enough)
    kept = items.join(frequent.select("product_id"), "product_id")
    other = kept.withColumnRenamed("product_id", "product_b")
    pairs = kept.withColumnRenamed("product_id", "product_a").join(other, ["customer_id", "order_date"]) \
        .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("with_a"))
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("with_b"), "total")
    return pairs.join(a, "product_a").join(b, "product_b") \
        .filter(F.lit(per_baskets) * F.col("baskets") >= F.col("total")) \
        .select("product_a", "product_b", "baskets", (F.col("baskets") / F.col("with_a")).alias("confidence_a_to_b"),
                (F.col("baskets") / F.col("with_b")).alias("confidence_b_to_a"),
                (F.col("baskets") / F.col("with_a") / (F.col("with_b") / F.col("total"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT customer_id, order_date, product_id FROM order_records
           WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL),
t AS (SELECT count(*) AS total FROM (SELECT DISTINCT customer_id, order_date FROM i)),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
      FROM i a JOIN i b USING (customer_id, order_date) WHERE a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / a.n AS confidence_a_to_b, baskets / b.n AS confidence_b_to_a,
       baskets / a.n / (b.n / total) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b CROSS JOIN t
WHERE 10000 * baskets >= total
"""
