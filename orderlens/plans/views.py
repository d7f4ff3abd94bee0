"""The seven reporting views.

Each view is a function from the landed tables to a lazy DataFrame.  They are
the shared base of the dashboard, report, extract and workbook datasets;
``sources.lasting_views`` publishes them by name for SQL users.

Every view follows the same population rules: "delivered" means status is
exactly 'Delivered' (no trimming or case folding), every stored order row
counts including re-sent copies, and an order with two shipments is paired
with both.  Each view's SQL constant states the same result in plain SQL over
the landed tables and is used as an independent check of the DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_label, month_start
from orderlens.functions.measures import (delivered, margin, money, nan_to_null, pct, profit_of,
                                          ratio)
from orderlens.operators.joins import (pairs_count, pairs_count_if,
                                      pairs_nonnull, pairs_sum, weighted_delivered_pairs)
from orderlens.sources.tables import Tables


def sales_sums(prefix: str = "") -> list:
    """Distinct orders and exact revenue, cost and profit sums (aggregates)."""
    return [
        F.count_distinct("order_id").alias(f"{prefix}orders"),
        F.sum("revenue").alias(f"{prefix}revenue_sum"),
        F.sum("cogs").alias(f"{prefix}cogs_sum"),
        F.sum(profit_of()).alias(f"{prefix}profit_sum"),
    ]


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Delivered sums per order month (month is null for a null order date)."""
    return (delivered(orders)
            .select("order_id", "revenue", "cogs", month_start("order_date").alias("month"))
            .groupBy("month")
            .agg(*sales_sums()))


def monthly_revenue(t: Tables) -> DataFrame:
    m = monthly_sales(t.orders)
    return m.select(
        "month",
        F.year("month").alias("year"),
        F.month("month").alias("month_num"),
        month_label("month").alias("month_label"),
        "orders",
        money("revenue_sum").alias("revenue"),
        money("cogs_sum").alias("cogs"),
        money("profit_sum").alias("gross_profit"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(year(date_trunc('month', order_date)) AS INTEGER) AS year,
       CAST(month(date_trunc('month', order_date)) AS INTEGER) AS month_num,
       strftime(date_trunc('month', order_date), '%b %Y') AS month_label,
       count(DISTINCT order_id) AS orders,
       round(sum(revenue), 2)::DOUBLE AS revenue,
       round(sum(cogs), 2)::DOUBLE AS cogs,
       round(sum(revenue - cogs), 2)::DOUBLE AS gross_profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered'
GROUP BY 1, 2, 3, 4
"""


def product_sales(orders: DataFrame) -> DataFrame:
    """Delivered sums per product as named on the order row."""
    return (delivered(orders)
            .groupBy("product_id", "product_name", "category", "sub_category")
            .agg(*sales_sums(),
                 F.sum("quantity").alias("units_sold"),
                 F.sum("discount").alias("discount_sum"),
                 F.count("discount").alias("discount_n")))


def product_performance(t: Tables) -> DataFrame:
    catalog = (t.products.select("product_id", "unit_cost", "unit_price"))
    p = product_sales(t.orders).join(catalog, "product_id")
    return p.select(
        "product_id", "product_name", "category", "sub_category",
        F.col("unit_cost").cast("double").alias("unit_cost"),
        F.col("unit_price").cast("double").alias("unit_price"),
        "orders",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        money("revenue_sum").alias("revenue"),
        money("cogs_sum").alias("cogs"),
        money("profit_sum").alias("gross_profit"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
        ratio("discount_sum", "discount_n", 1, factor=100).alias("avg_discount_pct"),
    )


PRODUCT_PERFORMANCE_SQL = """
SELECT o.product_id, o.product_name, o.category, o.sub_category,
       p.unit_cost::DOUBLE AS unit_cost, p.unit_price::DOUBLE AS unit_price,
       count(DISTINCT o.order_id) AS orders,
       sum(o.quantity)::BIGINT AS units_sold,
       round(sum(o.revenue), 2)::DOUBLE AS revenue,
       round(sum(o.cogs), 2)::DOUBLE AS cogs,
       round(sum(o.revenue - o.cogs), 2)::DOUBLE AS gross_profit,
       round(100 * sum(o.revenue - o.cogs) / nullif(sum(o.revenue), 0), 2) AS margin_pct,
       ((20 * sum(o.discount * 10000)::HUGEINT + 100 * count(o.discount))
          // nullif(200 * count(o.discount), 0)) / 10.0 AS avg_discount_pct
FROM order_records o JOIN product_catalog p ON o.product_id = p.product_id
WHERE o.status = 'Delivered'
GROUP BY o.product_id, o.product_name, o.category, o.sub_category, p.unit_cost, p.unit_price
"""


def supplier_shipment_sums(t: Tables) -> DataFrame:
    """Per supplier_id of the order row: shipment, punctuality, cost and revenue sums."""
    pairs = weighted_delivered_pairs(
        t.orders, t.shipments, ["supplier_id", "revenue"],
        ["shipment_id", "on_time", "delay_days", "shipment_cost"])
    delay = nan_to_null("delay_days")
    return (pairs.groupBy("supplier_id").agg(
        F.count_distinct("shipment_id").alias("total_shipments"),
        pairs_count_if(F.col("on_time")).alias("on_time_count"),
        pairs_sum(delay.cast("decimal(20,4)")).alias("delay_sum"),
        pairs_nonnull(delay).alias("delay_n"),
        pairs_sum(F.col("shipment_cost")).alias("cost_sum"),
        pairs_nonnull(F.col("shipment_cost")).alias("cost_n"),
        pairs_sum(F.col("revenue")).alias("revenue_sum")))


def supplier_scorecard_view(t: Tables) -> DataFrame:
    roster = t.suppliers
    s = supplier_shipment_sums(t).join(roster, "supplier_id")
    return s.select(
        "supplier_id", "supplier_name",
        F.col("country").alias("supplier_country"),
        "reliability_score",
        F.col("lead_time_days").alias("contracted_lead_days"),
        F.col("category").alias("supplier_category"),
        "total_shipments", "on_time_count",
        pct("on_time_count", "total_shipments").alias("on_time_rate_pct"),
        ratio("delay_sum", "delay_n", 2).alias("avg_delay_days"),
        money("cost_sum").alias("total_shipping_cost"),
        money("revenue_sum").alias("revenue_handled"),
    )


SUPPLIER_SCORECARD_VIEW_SQL = """
SELECT r.supplier_id, r.supplier_name, r.country AS supplier_country, r.reliability_score,
       r.lead_time_days AS contracted_lead_days, r.category AS supplier_category,
       count(DISTINCT s.shipment_id) AS total_shipments,
       count(*) FILTER (WHERE s.on_time) AS on_time_count,
       round(100.0 * count(*) FILTER (WHERE s.on_time) / nullif(count(DISTINCT s.shipment_id), 0), 2)
           AS on_time_rate_pct,
       CAST(sign(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) + count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END)) // nullif(2 * count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END), 0)) AS DOUBLE) / 100 AS avg_delay_days,
       round(sum(s.shipment_cost), 2)::DOUBLE AS total_shipping_cost,
       round(sum(o.revenue), 2)::DOUBLE AS revenue_handled
FROM order_records o
JOIN shipment_records s ON o.order_id = s.order_id
JOIN supplier_roster r ON o.supplier_id = r.supplier_id
WHERE o.status = 'Delivered'
GROUP BY ALL
"""


def with_customers(groups: DataFrame, orders: DataFrame, *keys: str) -> DataFrame:
    """Add each group's number of distinct customers with delivered orders.

    Counted apart from the groups' distinct orders: two distinct counts in one
    aggregate would shuffle every row more than once.
    """
    counts = delivered(orders).groupBy(*keys).agg(F.count_distinct("customer_id").alias("customers")) \
        .withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return groups.join(counts, same).drop(*[f"_{k}" for k in keys])


def regional_summary(t: Tables) -> DataFrame:
    r = with_customers(delivered(t.orders).groupBy("region", "segment")
                       .agg(*sales_sums(), F.count("revenue").alias("revenue_n")),
                       t.orders, "region", "segment")
    return r.select(
        "region", "segment", "customers", "orders",
        money("revenue_sum").alias("revenue"),
        money("cogs_sum").alias("cogs"),
        money("profit_sum").alias("gross_profit"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
        ratio("revenue_sum", "revenue_n", 2).alias("avg_order_value"),
    )


REGIONAL_SUMMARY_SQL = """
SELECT region, segment, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       round(sum(revenue), 2)::DOUBLE AS revenue, round(sum(cogs), 2)::DOUBLE AS cogs,
       round(sum(revenue - cogs), 2)::DOUBLE AS gross_profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct,
       CAST(sign(CAST(sum((revenue) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((revenue) * 100) AS HUGEINT)) + count(revenue)) // nullif(2 * count(revenue), 0)) AS DOUBLE) / 100::DOUBLE AS avg_order_value
FROM order_records WHERE status = 'Delivered'
GROUP BY region, segment
"""


def carrier_sums(t: Tables) -> DataFrame:
    """Per carrier over delivered pairs: counts and exact sums."""
    pairs = weighted_delivered_pairs(t.orders, t.shipments, [],
                                     ["carrier", "on_time", "delay_days", "shipment_cost"])
    delay = nan_to_null("delay_days")
    return pairs.groupBy("carrier").agg(
        pairs_count().alias("total_shipments"),
        pairs_count_if(F.col("on_time")).alias("on_time_shipments"),
        pairs_sum(delay.cast("decimal(20,4)")).alias("delay_sum"),
        pairs_nonnull(delay).alias("delay_n"),
        pairs_sum(F.col("shipment_cost")).alias("cost_sum"),
        pairs_nonnull(F.col("shipment_cost")).alias("cost_n"))


def carrier_performance_view(t: Tables) -> DataFrame:
    return carrier_sums(t).select(
        "carrier", "total_shipments", "on_time_shipments",
        pct("on_time_shipments", "total_shipments").alias("on_time_pct"),
        ratio("delay_sum", "delay_n", 2).alias("avg_delay_days"),
        ratio("cost_sum", "cost_n", 2).alias("avg_shipment_cost"),
        money("cost_sum").alias("total_shipment_cost"),
    )


CARRIER_PERFORMANCE_VIEW_SQL = """
SELECT s.carrier, count(*) AS total_shipments,
       count(*) FILTER (WHERE s.on_time) AS on_time_shipments,
       round(100.0 * count(*) FILTER (WHERE s.on_time) / count(*), 2) AS on_time_pct,
       CAST(sign(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) + count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END)) // nullif(2 * count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END), 0)) AS DOUBLE) / 100 AS avg_delay_days,
       CAST(sign(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) + count(s.shipment_cost)) // nullif(2 * count(s.shipment_cost), 0)) AS DOUBLE) / 100::DOUBLE AS avg_shipment_cost,
       round(sum(s.shipment_cost), 2)::DOUBLE AS total_shipment_cost
FROM shipment_records s JOIN order_records o ON o.order_id = s.order_id
WHERE o.status = 'Delivered'
GROUP BY s.carrier
"""


def order_fulfillment(t: Tables) -> DataFrame:
    """Every order row with each of its shipments (left join on order_id)."""
    o = t.orders.select("order_id", "order_date", "ship_date", "status", "region", "segment",
                        "product_name", "category", "supplier_name", "quantity", "revenue", "cogs")
    s = t.shipments.select("order_id", "actual_delivery", "carrier", "on_time", "delay_days",
                           "shipment_cost")
    j = o.join(s, "order_id", "left")
    return j.select(
        "order_id", "order_date", "ship_date", "actual_delivery", "status", "region", "segment",
        "product_name", "category", "supplier_name", "carrier", "on_time",
        nan_to_null("delay_days").cast("int").alias("delay_days"),
        F.col("shipment_cost").cast("double").alias("shipment_cost"),
        "quantity",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("cogs").cast("double").alias("cogs"),
        profit_of().cast("double").alias("gross_profit"),
        F.datediff("actual_delivery", "order_date").alias("days_to_deliver"),
    )


ORDER_FULFILLMENT_SQL = """
SELECT o.order_id, o.order_date, o.ship_date, s.actual_delivery, o.status, o.region, o.segment,
       o.product_name, o.category, o.supplier_name, s.carrier, s.on_time,
       CAST(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END AS INTEGER) AS delay_days,
       s.shipment_cost::DOUBLE AS shipment_cost, o.quantity, o.revenue::DOUBLE AS revenue,
       o.cogs::DOUBLE AS cogs, (o.revenue - o.cogs)::DOUBLE AS gross_profit,
       CAST(s.actual_delivery - o.order_date AS INTEGER) AS days_to_deliver
FROM order_records o LEFT JOIN shipment_records s ON o.order_id = s.order_id
"""


def monthly_growth_sums(orders: DataFrame) -> DataFrame:
    """Monthly sums beside the previous month present (months ascending, null last).

    The window has no partition key, but it runs over one row per month.
    """
    w = Window.orderBy(F.col("month").asc_nulls_last())
    return (monthly_sales(orders)
            .withColumn("prev_revenue_sum", F.lag("revenue_sum").over(w))
            .withColumn("prev_orders", F.lag("orders").over(w)))


def mom_growth(t: Tables) -> DataFrame:
    m = monthly_growth_sums(t.orders)
    return m.select(
        "month",
        money("revenue_sum").alias("revenue"),
        money("profit_sum").alias("gross_profit"),
        "orders",
        money("prev_revenue_sum").alias("prev_revenue"),
        pct(F.col("revenue_sum") - F.col("prev_revenue_sum"), "prev_revenue_sum")
        .alias("mom_revenue_growth_pct"),
        pct(F.col("orders") - F.col("prev_orders"), "prev_orders").alias("mom_orders_growth_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


MOM_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS rev,
         sum(revenue - cogs) AS profit, count(DISTINCT order_id) AS orders
  FROM order_records WHERE status = 'Delivered' GROUP BY 1
), l AS (
  SELECT *, lag(rev) OVER (ORDER BY month NULLS LAST) AS prev_rev,
            lag(orders) OVER (ORDER BY month NULLS LAST) AS prev_orders FROM m
)
SELECT month, round(rev, 2)::DOUBLE AS revenue, round(profit, 2)::DOUBLE AS gross_profit, orders,
       round(prev_rev, 2)::DOUBLE AS prev_revenue,
       round(100 * (rev - prev_rev) / nullif(prev_rev, 0), 2) AS mom_revenue_growth_pct,
       round(100.0 * (orders - prev_orders) / nullif(prev_orders, 0), 2) AS mom_orders_growth_pct
FROM l
"""


__all__ = [name for name in dir() if not name.startswith("_")]
