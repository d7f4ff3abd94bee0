"""What was known when an order was placed or landed: earlier prices and supplier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import pct, ratio
from orderlens.operators.running import running_sum
from orderlens.operators.versions import first_version
from orderlens.sources.tables import Tables


def price_change_before_order(t: Tables) -> DataFrame:
    """Each order with its product's price in the latest earlier order, and the change since in percent.

    Orders of one day don't precede one another, so a product's prices are first
    reduced to the last one of each day.  The window then runs over days, and a
    product that holds much of all orders is spread by day in the joins.
    """
    orders = first_version(t.orders.select("order_id", "product_id", "order_date", "unit_price", "loaded_at")) \
        .drop("loaded_at")
    price = F.when(F.col("unit_price").isNotNull(), F.struct("order_id", "unit_price"))
    days = orders.filter("product_id IS NOT NULL AND order_date IS NOT NULL") \
        .groupBy("product_id", "order_date").agg(F.max(price).alias("price"))
    earlier = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("price").isNotNull(), F.struct("order_date", "price.unit_price"))
    days = days.select("product_id", "order_date", F.last(priced, ignorenulls=True).over(earlier).alias("previous"))
    previous = F.col("previous.unit_price")
    return orders.join(days, ["product_id", "order_date"], "left").select(
        "order_id", "product_id", "order_date", "unit_price", F.col("previous.order_date").alias("previous_date"),
        previous.alias("previous_price"),
        ratio(F.col("unit_price") - previous, previous, 2, factor=100).alias("change_pct"))


PRICE_CHANGE_BEFORE_ORDER_SQL = """
WITH o AS (SELECT order_id, arg_min(struct_pack(p := product_id, d := order_date, u := unit_price), loaded_at) AS s
           FROM order_records GROUP BY 1),
n AS (SELECT order_id, s.p AS product_id, s.d AS order_date, s.u AS unit_price FROM o),
b AS (SELECT n.order_id, max(struct_pack(d := e.order_date, i := e.order_id, u := e.unit_price)) AS e
      FROM n JOIN n e ON n.product_id = e.product_id AND e.order_date < n.order_date AND e.unit_price IS NOT NULL
      GROUP BY 1)
SELECT n.*, e.d AS previous_date, e.u AS previous_price,
       round(100 * (unit_price - e.u) / nullif(e.u, 0), 2)::DOUBLE AS change_pct
FROM n LEFT JOIN b USING (order_id)
"""


def supplier_record_at_order(t: Tables) -> DataFrame:
    """Each order with its supplier's number of known shipments, and their on-time rate, when the order landed.

    Orders and shipments are one sequence of events by supplier and landing
    time.  Running sums over slices of it give each order what landed before,
    also for a supplier with a large share of all rows.
    """
    orders = first_version(t.orders.select("order_id", "supplier_id", "loaded_at"))
    shipments = t.shipments.filter("on_time IS NOT NULL AND order_id IS NOT NULL") \
        .select("shipment_id", "order_id", "on_time", "loaded_at").dropDuplicates(["shipment_id"])
    of_order = orders.filter("supplier_id IS NOT NULL").select("order_id", "supplier_id")
    outcomes = shipments.join(of_order, "order_id").select(
        F.lit(None).cast("string").alias("order_id"), "supplier_id", "loaded_at", F.lit(1).alias("kind"),
        F.lit(1).cast("long").alias("known"), F.col("on_time").cast("long").alias("on_time"))
    asked = orders.filter("supplier_id IS NOT NULL").select(
        "order_id", "supplier_id", "loaded_at", F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("known"), F.lit(0).cast("long").alias("on_time"))
    # At one moment orders come first, so they don't see what landed together with them.
    order = ["loaded_at", "kind"]
    counted = running_sum(asked.unionByName(outcomes), "known", "supplier_id", order, out="known_shipments")
    counted = running_sum(counted, "on_time", "supplier_id", order, out="on_time_shipments")
    counted = counted.filter("kind = 0").select(
        "order_id", "loaded_at", "supplier_id", F.col("known_shipments").cast("long").alias("known_shipments"),
        pct("on_time_shipments", "known_shipments").alias("on_time_pct"))
    unknown = orders.filter("supplier_id IS NULL").select(
        "order_id", "loaded_at", "supplier_id", F.lit(0).cast("long").alias("known_shipments"),
        F.lit(None).cast("double").alias("on_time_pct"))
    return counted.unionByName(unknown)


SUPPLIER_RECORD_AT_ORDER_SQL = """
WITH o AS (SELECT order_id, min(loaded_at) AS loaded_at,
                  arg_min(struct_pack(s := supplier_id), loaded_at).s AS supplier_id FROM order_records GROUP BY 1),
s AS (SELECT DISTINCT shipment_id, supplier_id, on_time, r.loaded_at
      FROM shipment_records r JOIN o USING (order_id) WHERE on_time IS NOT NULL AND supplier_id IS NOT NULL)
SELECT order_id, any_value(o.loaded_at) AS loaded_at, any_value(o.supplier_id) AS supplier_id,
       count(s.shipment_id) AS known_shipments,
       round(100.0 * count(*) FILTER (WHERE s.on_time) / nullif(count(s.shipment_id), 0), 2) AS on_time_pct
FROM o LEFT JOIN s ON o.supplier_id = s.supplier_id AND s.loaded_at < o.loaded_at
GROUP BY order_id
"""
