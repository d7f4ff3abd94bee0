"""Business queries over delivered orders: totals, trends, rankings and delivery.

All queries read order rows as landed: delivered means status exactly
'Delivered', copies and corrected versions all count, and grouping values are
compared exactly as copied on the order row.  Top-k cuts break ties by the
grouping columns so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_start
from orderlens.functions.measures import delivered, margin, money, nan_to_null, pct, ratio
from orderlens.operators.joins import (pairs_count, pairs_nonnull, pairs_sum,
                                      weighted_delivered_pairs)
from orderlens.operators.running import running_sum
from orderlens.plans import views
from orderlens.sources.tables import Tables


def _asc(*names: str) -> list:
    return [F.col(n).asc_nulls_last() for n in names]


def revenue_summary(t: Tables) -> DataFrame:
    d = delivered(t.orders).agg(*views.sales_sums(), F.count("revenue").alias("revenue_n"))
    return d.select(
        F.col("orders").alias("total_orders"),
        F.col("revenue_sum").cast("double").alias("gross_revenue"),
        F.col("cogs_sum").cast("double").alias("total_cogs"),
        F.col("profit_sum").cast("double").alias("gross_profit"),
        margin("profit_sum", "revenue_sum").alias("gross_margin_pct"),
        ratio("revenue_sum", "revenue_n", 2).alias("avg_order_value"),
    )


REVENUE_SUMMARY_SQL = """
SELECT count(DISTINCT order_id) AS total_orders, sum(revenue)::DOUBLE AS gross_revenue,
       sum(cogs)::DOUBLE AS total_cogs, sum(revenue - cogs)::DOUBLE AS gross_profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS gross_margin_pct,
       CAST(sign(CAST(sum((revenue) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((revenue) * 100) AS HUGEINT)) + count(revenue)) // nullif(2 * count(revenue), 0)) AS DOUBLE) / 100::DOUBLE AS avg_order_value
FROM order_records WHERE status = 'Delivered'
"""


def monthly_revenue_trend(t: Tables) -> DataFrame:
    return views.monthly_sales(t.orders).select(
        "month", "orders",
        money("revenue_sum").alias("revenue"),
        money("profit_sum").alias("gross_profit"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


MONTHLY_REVENUE_TREND_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       round(sum(revenue), 2)::DOUBLE AS revenue, round(sum(revenue - cogs), 2)::DOUBLE AS gross_profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered' GROUP BY 1
"""


def category_revenue(t: Tables) -> DataFrame:
    c = delivered(t.orders).groupBy("category").agg(*views.sales_sums())
    return c.select(
        "category", "orders",
        money("revenue_sum").alias("revenue"),
        money("cogs_sum").alias("cogs"),
        money("profit_sum").alias("gross_profit"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), *_asc("category"))


CATEGORY_REVENUE_SQL = """
SELECT category, count(DISTINCT order_id) AS orders, round(sum(revenue), 2)::DOUBLE AS revenue,
       round(sum(cogs), 2)::DOUBLE AS cogs, round(sum(revenue - cogs), 2)::DOUBLE AS gross_profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered' GROUP BY category
"""


def top_products(t: Tables, n: int = 10) -> DataFrame:
    keys = ["product_id", "product_name", "category"]
    p = delivered(t.orders).groupBy(*keys).agg(*views.sales_sums(),
                                               F.sum("quantity").alias("units_sold"))
    return (p.orderBy(F.col("revenue_sum").desc_nulls_last(), *_asc(*keys)).limit(n)
            .select(*keys, "orders", F.col("units_sold").cast("bigint").alias("units_sold"),
                    money("revenue_sum").alias("revenue"),
                    money("profit_sum").alias("profit"),
                    margin("profit_sum", "revenue_sum").alias("margin_pct")))


TOP_PRODUCTS_SQL = """
SELECT product_id, product_name, category, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units_sold, round(sum(revenue), 2)::DOUBLE AS revenue,
       round(sum(revenue - cogs), 2)::DOUBLE AS profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered'
GROUP BY product_id, product_name, category
ORDER BY sum(revenue) DESC NULLS LAST, product_id, product_name, category
LIMIT 10
"""


def top_customers(t: Tables, n: int = 10) -> DataFrame:
    keys = ["customer_id", "customer_name", "segment", "region"]
    c = delivered(t.orders).groupBy(*keys).agg(*views.sales_sums(),
                                               F.count("revenue").alias("revenue_n"))
    return (c.orderBy(F.col("revenue_sum").desc_nulls_last(), *_asc(*keys)).limit(n)
            .select(*keys, "orders",
                    money("revenue_sum").alias("lifetime_revenue"),
                    ratio("revenue_sum", "revenue_n", 2).alias("avg_order_value"),
                    money("profit_sum").alias("lifetime_profit")))


TOP_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, segment, region, count(DISTINCT order_id) AS orders,
       round(sum(revenue), 2)::DOUBLE AS lifetime_revenue, CAST(sign(CAST(sum((revenue) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((revenue) * 100) AS HUGEINT)) + count(revenue)) // nullif(2 * count(revenue), 0)) AS DOUBLE) / 100::DOUBLE AS avg_order_value,
       round(sum(revenue - cogs), 2)::DOUBLE AS lifetime_profit
FROM order_records WHERE status = 'Delivered'
GROUP BY ALL
ORDER BY sum(revenue) DESC NULLS LAST, customer_id, customer_name, segment, region
LIMIT 10
"""


def segment_revenue(t: Tables) -> DataFrame:
    s = views.with_customers(delivered(t.orders).groupBy("segment").agg(
        *views.sales_sums(), F.count("revenue").alias("revenue_n")), t.orders, "segment")
    return s.select(
        "segment", "customers", "orders",
        money("revenue_sum").alias("total_revenue"),
        ratio("revenue_sum", "revenue_n", 2).alias("avg_order_value"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), *_asc("segment"))


SEGMENT_REVENUE_SQL = """
SELECT segment, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       round(sum(revenue), 2)::DOUBLE AS total_revenue, CAST(sign(CAST(sum((revenue) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((revenue) * 100) AS HUGEINT)) + count(revenue)) // nullif(2 * count(revenue), 0)) AS DOUBLE) / 100::DOUBLE AS avg_order_value,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered' GROUP BY segment
"""


def supplier_scorecard(t: Tables) -> DataFrame:
    s = views.supplier_shipment_sums(t).join(t.suppliers, "supplier_id")
    return s.select(
        "supplier_id", "supplier_name",
        F.col("country").alias("supplier_country"),
        "reliability_score",
        F.col("lead_time_days").alias("contracted_lead_days"),
        "total_shipments",
        F.col("on_time_count").alias("on_time_deliveries"),
        pct("on_time_count", "total_shipments").alias("on_time_rate_pct"),
        ratio("delay_sum", "delay_n", 2).alias("avg_delay_days"),
        money("cost_sum").alias("total_shipping_cost"),
        ratio("cost_sum", "cost_n", 2).alias("avg_shipment_cost"),
        money("revenue_sum").alias("revenue_handled"),
    ).orderBy(F.col("on_time_rate_pct").desc_nulls_last(), *_asc("supplier_id"))


SUPPLIER_SCORECARD_SQL = """
SELECT r.supplier_id, r.supplier_name, r.country AS supplier_country, r.reliability_score,
       r.lead_time_days AS contracted_lead_days, count(DISTINCT s.shipment_id) AS total_shipments,
       count(*) FILTER (WHERE s.on_time) AS on_time_deliveries,
       round(100.0 * count(*) FILTER (WHERE s.on_time) / nullif(count(DISTINCT s.shipment_id), 0), 2)
           AS on_time_rate_pct,
       CAST(sign(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) + count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END)) // nullif(2 * count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END), 0)) AS DOUBLE) / 100 AS avg_delay_days,
       round(sum(s.shipment_cost), 2)::DOUBLE AS total_shipping_cost,
       CAST(sign(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) + count(s.shipment_cost)) // nullif(2 * count(s.shipment_cost), 0)) AS DOUBLE) / 100::DOUBLE AS avg_shipment_cost,
       round(sum(o.revenue), 2)::DOUBLE AS revenue_handled
FROM order_records o JOIN shipment_records s ON o.order_id = s.order_id
JOIN supplier_roster r ON o.supplier_id = r.supplier_id
WHERE o.status = 'Delivered' GROUP BY ALL
"""


def supplier_delay_distribution(t: Tables) -> DataFrame:
    pairs = weighted_delivered_pairs(t.orders, t.shipments, ["supplier_name"], ["delay_days"])
    delay = nan_to_null("delay_days")
    return (pairs.filter(delay.isNotNull())
            .groupBy("supplier_name", delay.cast("int").alias("delay_days"))
            .agg(pairs_count().alias("shipment_count"))
            .orderBy(*_asc("supplier_name", "delay_days")))


SUPPLIER_DELAY_DISTRIBUTION_SQL = """
SELECT o.supplier_name, CAST(s.delay_days AS INTEGER) AS delay_days, count(*) AS shipment_count
FROM order_records o JOIN shipment_records s ON o.order_id = s.order_id
WHERE o.status = 'Delivered' AND s.delay_days IS NOT NULL AND NOT isnan(s.delay_days)
GROUP BY 1, 2
"""


def carrier_performance(t: Tables) -> DataFrame:
    v = views.carrier_performance_view(t)
    return v.select(
        "carrier",
        F.col("total_shipments").alias("shipments"),
        F.col("on_time_shipments").alias("on_time"),
        "on_time_pct", "avg_delay_days",
        F.col("avg_shipment_cost").alias("avg_cost"),
        F.col("total_shipment_cost").alias("total_cost"),
    ).orderBy(F.col("on_time_pct").desc_nulls_last(), *_asc("carrier"))


CARRIER_PERFORMANCE_SQL = """
SELECT s.carrier, count(*) AS shipments, count(*) FILTER (WHERE s.on_time) AS on_time,
       round(100.0 * count(*) FILTER (WHERE s.on_time) / count(*), 2) AS on_time_pct,
       CAST(sign(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) + count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END)) // nullif(2 * count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END), 0)) AS DOUBLE) / 100 AS avg_delay_days,
       CAST(sign(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) + count(s.shipment_cost)) // nullif(2 * count(s.shipment_cost), 0)) AS DOUBLE) / 100::DOUBLE AS avg_cost, round(sum(s.shipment_cost), 2)::DOUBLE AS total_cost
FROM shipment_records s JOIN order_records o ON o.order_id = s.order_id
WHERE o.status = 'Delivered' GROUP BY s.carrier
"""


def region_fulfillment_days(t: Tables) -> DataFrame:
    pairs = weighted_delivered_pairs(t.orders, t.shipments, ["region", "order_date"],
                                     ["actual_delivery", "delay_days", "shipment_cost"])
    days = F.datediff("actual_delivery", "order_date")
    delay = nan_to_null("delay_days")
    r = pairs.groupBy("region").agg(
        F.count_distinct("order_id").alias("orders"),
        pairs_sum(days).alias("days_sum"), pairs_nonnull(days).alias("days_n"),
        pairs_sum(delay.cast("decimal(20,4)")).alias("delay_sum"),
        pairs_nonnull(delay).alias("delay_n"),
        pairs_sum(F.col("shipment_cost")).alias("cost_sum"),
        pairs_nonnull(F.col("shipment_cost")).alias("cost_n"))
    return r.select(
        "region", "orders",
        ratio("days_sum", "days_n", 1).alias("avg_fulfillment_days"),
        ratio("delay_sum", "delay_n", 2).alias("avg_delay_days"),
        ratio("cost_sum", "cost_n", 2).alias("avg_shipment_cost"),
    ).orderBy(F.col("avg_fulfillment_days").desc_nulls_last(), *_asc("region"))


REGION_FULFILLMENT_DAYS_SQL = """
SELECT o.region, count(DISTINCT o.order_id) AS orders,
       CAST(sign(CAST(sum((s.actual_delivery - o.order_date) * 10) AS HUGEINT)) * ((2 * abs(CAST(sum((s.actual_delivery - o.order_date) * 10) AS HUGEINT)) + count(s.actual_delivery - o.order_date)) // nullif(2 * count(s.actual_delivery - o.order_date), 0)) AS DOUBLE) / 10 AS avg_fulfillment_days,
       CAST(sign(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) + count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END)) // nullif(2 * count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END), 0)) AS DOUBLE) / 100 AS avg_delay_days,
       CAST(sign(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) + count(s.shipment_cost)) // nullif(2 * count(s.shipment_cost), 0)) AS DOUBLE) / 100::DOUBLE AS avg_shipment_cost
FROM order_records o JOIN shipment_records s ON o.order_id = s.order_id
WHERE o.status = 'Delivered' GROUP BY o.region
"""


def order_status_breakdown(t: Tables) -> DataFrame:
    counts = t.orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    # One row per distinct status value: the unpartitioned window is tiny.
    total = F.sum("order_count").over(Window.partitionBy())
    return counts.select("status", "order_count",
                         pct("order_count", total).alias("pct_of_total")) \
        .orderBy(F.col("order_count").desc(), *_asc("status"))


ORDER_STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS order_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct_of_total
FROM order_records GROUP BY status
"""


def region_segment_revenue(t: Tables) -> DataFrame:
    r = delivered(t.orders).groupBy("region", "segment").agg(*views.sales_sums())
    return r.select(
        "region", "segment", "orders",
        money("revenue_sum").alias("revenue"),
        money("profit_sum").alias("profit"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), *_asc("region", "segment"))


REGION_SEGMENT_REVENUE_SQL = """
SELECT region, segment, count(DISTINCT order_id) AS orders, round(sum(revenue), 2)::DOUBLE AS revenue,
       round(sum(revenue - cogs), 2)::DOUBLE AS profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered' GROUP BY region, segment
"""


def mom_revenue_growth(t: Tables) -> DataFrame:
    m = views.monthly_growth_sums(t.orders)
    return m.select(
        "month",
        money("revenue_sum").alias("revenue"),
        money("prev_revenue_sum").alias("prev_month_revenue"),
        pct(F.col("revenue_sum") - F.col("prev_revenue_sum"), "prev_revenue_sum")
        .alias("mom_growth_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


MOM_REVENUE_GROWTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS rev
           FROM order_records WHERE status = 'Delivered' GROUP BY 1),
l AS (SELECT *, lag(rev) OVER (ORDER BY month NULLS LAST) AS prev FROM m)
SELECT month, round(rev, 2)::DOUBLE AS revenue, round(prev, 2)::DOUBLE AS prev_month_revenue,
       round(100 * (rev - prev) / nullif(prev, 0), 2) AS mom_growth_pct FROM l
"""


def running_revenue_ytd(t: Tables, slices: int | None = None) -> DataFrame:
    """Cumulative delivered revenue per calendar year, one row per delivered row.

    Uses range-partitioned slices with per-slice offsets, so no task holds a
    whole year of rows.
    """
    rows = delivered(t.orders).select("order_date", "order_id", "revenue",
                                      F.year("order_date").alias("year"))
    ran = running_sum(rows, "revenue", "year", ["order_date", "order_id"],
                      out="running", slices=slices)
    return ran.select("order_date", "year",
                      F.col("revenue").cast("double").alias("revenue"),
                      money("running").alias("running_total_ytd"))


RUNNING_REVENUE_YTD_SQL = """
SELECT order_date, CAST(year(order_date) AS INTEGER) AS year, revenue::DOUBLE AS revenue,
       round(sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date, order_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DOUBLE
           AS running_total_ytd
FROM order_records WHERE status = 'Delivered'
"""


def customer_rank_in_segment(t: Tables, limit: int | None = 30) -> DataFrame:
    keys = ["customer_id", "customer_name", "segment"]
    c = delivered(t.orders).groupBy(*keys).agg(F.round(F.sum("revenue"), 2).alias("total"))
    # Ranking runs over one row per customer, partitioned by segment.
    w = Window.partitionBy("segment").orderBy(F.col("total").desc_nulls_last())
    ranked = c.withColumn("rank_in_segment", F.rank().over(w))
    ordered = ranked.orderBy(F.col("segment").asc_nulls_last(), "rank_in_segment",
                             F.col("customer_id").asc_nulls_last())
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("segment", "customer_name",
                          F.col("total").cast("double").alias("total_revenue"),
                          F.col("rank_in_segment").cast("int").alias("rank_in_segment"))


CUSTOMER_RANK_IN_SEGMENT_SQL = """
WITH c AS (SELECT customer_id, customer_name, segment, round(sum(revenue), 2) AS total
           FROM order_records WHERE status = 'Delivered' GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY segment ORDER BY total DESC NULLS LAST) AS rk FROM c)
SELECT segment, customer_name, total::DOUBLE AS total_revenue, CAST(rk AS INTEGER) AS rank_in_segment
FROM r ORDER BY segment NULLS LAST, rk, customer_id NULLS LAST LIMIT 30
"""


def rolling_30d_revenue(t: Tables, rows: int = 30) -> DataFrame:
    daily = delivered(t.orders).groupBy("order_date").agg(F.sum("revenue").alias("day_sum"))
    # One row per day with delivered orders, so this unpartitioned window is small.
    w = Window.orderBy(F.col("order_date").asc_nulls_last()).rowsBetween(-(rows - 1), 0)
    return daily.select(
        "order_date",
        money("day_sum").alias("daily_revenue"),
        ratio(F.sum("day_sum").over(w), F.count("day_sum").over(w), 2).alias("rolling_30d_avg"),
    ).orderBy(F.col("order_date").asc_nulls_last())


ROLLING_30D_REVENUE_SQL = """
WITH d AS (SELECT order_date, sum(revenue) AS s FROM order_records WHERE status = 'Delivered' GROUP BY 1)
SELECT order_date, round(s, 2)::DOUBLE AS daily_revenue,
       ((2 * CAST(sum(s * 100) OVER w AS HUGEINT) + count(s) OVER w) // (2 * count(s) OVER w)) / 100.0
           AS rolling_30d_avg
FROM d
WINDOW w AS (ORDER BY order_date NULLS LAST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def product_velocity(t: Tables) -> DataFrame:
    rows = t.orders.filter(F.col("status").isin("Delivered", "Shipped"))
    monthly = rows.groupBy("product_id", "product_name", month_start("order_date").alias("month")) \
        .agg(F.sum("quantity").alias("units"))
    p = monthly.groupBy("product_id", "product_name").agg(
        F.sum("units").alias("units_sum"), F.count("units").alias("units_n"),
        F.min("units").alias("min_month_units"), F.max("units").alias("max_month_units"),
        F.count("month").alias("months_active"))
    return p.select(
        "product_id", "product_name",
        ratio("units_sum", "units_n", 1).alias("avg_monthly_units"),
        F.col("min_month_units").cast("bigint"), F.col("max_month_units").cast("bigint"),
        "months_active",
    ).orderBy(F.col("avg_monthly_units").desc_nulls_last(), *_asc("product_id", "product_name"))


PRODUCT_VELOCITY_SQL = """
WITH m AS (SELECT product_id, product_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
                  sum(quantity) AS units
           FROM order_records WHERE status IN ('Delivered', 'Shipped') GROUP BY 1, 2, 3)
SELECT product_id, product_name,
       ((2 * sum(units) * 10 + count(units)) // nullif(2 * count(units), 0)) / 10.0 AS avg_monthly_units,
       min(units)::BIGINT AS min_month_units, max(units)::BIGINT AS max_month_units,
       count(month) AS months_active
FROM m GROUP BY 1, 2
"""
