"""Orders and shipments stored by order, so that joining them moves neither."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import Tables


def bucketed_fact_load(t: Tables, location: str, database: str = "default", buckets: int | None = None) -> DataFrame:
    """Store both fact tables in ``buckets`` buckets of ``order_id`` and count what they hold.

    The catalog knows the buckets, so later joins on order_id, also in other
    sessions, read both sides in place.  Earlier tables of these names are
    replaced; ``location`` is a folder of this load's own.  Rows are dealt by
    bucket before they are written, so a bucket is one file, or several where
    one order holds very many rows.  The default is as many buckets as the
    session has shuffle partitions.
    """
    spark = t.orders.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for name, rows in (("orders_by_order", t.orders), ("shipments_by_order", t.shipments)):
        rows.hint("rebalance", "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id") \
            .option("path", f"{location}/{name}").mode("overwrite").saveAsTable(f"`{database}`.{name}")
        stored = spark.table(f"`{database}`.{name}").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        counts.append(stored.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_stored"), F.count("order_id").alias("order_ids"))
                      .select(F.lit(name).alias("table_name"), "rows_stored", "order_ids"))
    return reduce(DataFrame.unionByName, counts)


BUCKETED_FACT_LOAD_SQL = """
SELECT 'orders_by_order' AS table_name, count(*) AS rows_stored, count(DISTINCT order_id) AS order_ids FROM order_records
UNION ALL SELECT 'shipments_by_order', count(*), count(DISTINCT order_id) FROM shipment_records
"""
