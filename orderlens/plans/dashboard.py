"""Datasets behind the operations dashboard.

Each function returns the table one chart or tile draws.  Steps a dashboard
would do on the client (tiering, pivoting, picking the best row, numbering
graph nodes) are done here in Spark, over tables that are already
aggregated, so nothing collects fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import iso_week, weekday_monday0, year_range
from orderlens.functions.measures import (DELIVERED, delivered, exact, exact_mean_sql, margin, mean,
                                          money, nan_to_null, pct, ratio, tier)
from orderlens.operators.joins import PAIR_WEIGHT, pairs_count, pairs_nonnull, pairs_sum
from orderlens.plans import views
from orderlens.sources.tables import Tables

FUNNEL_STAGES = ["Delivered", "Shipped", "Processing", "Cancelled"]
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _asc(*names: str) -> list:
    return [F.col(n).asc_nulls_last() for n in names]


def global_kpi_ticker(t: Tables, healthy: float = 90.0) -> DataFrame:
    head = delivered(t.orders).agg(
        F.sum("revenue").alias("rev"), F.sum(F.col("revenue") - F.col("cogs")).alias("profit"),
        F.count_distinct("order_id").alias("orders"))
    sup = views.supplier_scorecard_view(t).agg(mean("on_time_rate_pct", 1).alias("otr"))
    car = views.carrier_performance_view(t).agg(mean("on_time_pct", 1).alias("carrier_otr"))
    # Three one-row aggregates side by side.
    row = head.crossJoin(sup).crossJoin(car)
    return row.select(
        ratio("rev", F.lit(1_000_000), 2).alias("rev_m"),
        margin("profit", "rev").alias("margin"),
        "orders", "otr", "carrier_otr",
        (F.col("otr") >= F.lit(healthy)).alias("otr_ok"),
        (F.col("carrier_otr") >= F.lit(healthy)).alias("carrier_otr_ok"),
    )


def overview_kpis(t: Tables) -> DataFrame:
    is_delivered = F.col("status") == F.lit(DELIVERED)
    one = t.orders.agg(
        F.sum(F.when(is_delivered, F.col("revenue"))).alias("rev"),
        F.sum(F.when(is_delivered, F.col("cogs"))).alias("cogs_sum"),
        F.sum(F.when(is_delivered, F.col("revenue") - F.col("cogs"))).alias("profit"),
        F.count(F.when(is_delivered, F.col("revenue"))).alias("rev_n"),
        F.count_distinct(F.when(is_delivered, F.col("order_id"))).alias("delivered_orders"),
        F.count_if(F.col("status") == F.lit("Cancelled")).alias("cancelled_orders"),
        F.count_distinct("order_id").alias("total"))
    return one.select(
        money("rev").alias("revenue"), money("cogs_sum").alias("cogs"),
        money("profit").alias("profit"), margin("profit", "rev").alias("margin_pct"),
        "delivered_orders",
        ratio("rev", "rev_n", 2).alias("avg_order_value"),
        "cancelled_orders",
        pct("delivered_orders", "total", 2).alias("delivered_pct"),
        pct("cancelled_orders", "total", 1).alias("cancelled_pct"),
    )


OVERVIEW_KPIS_SQL = """
SELECT round(sum(revenue) FILTER (WHERE status = 'Delivered'), 2)::DOUBLE AS revenue,
       round(sum(cogs) FILTER (WHERE status = 'Delivered'), 2)::DOUBLE AS cogs,
       round(sum(revenue - cogs) FILTER (WHERE status = 'Delivered'), 2)::DOUBLE AS profit,
       round(100 * sum(revenue - cogs) FILTER (WHERE status = 'Delivered')
             / nullif(sum(revenue) FILTER (WHERE status = 'Delivered'), 0), 2) AS margin_pct,
       count(DISTINCT order_id) FILTER (WHERE status = 'Delivered') AS delivered_orders,
       CAST(sign(CAST(sum(revenue * 100) FILTER (WHERE status = 'Delivered') AS HUGEINT)) * ((2 * abs(CAST(sum(revenue * 100) FILTER (WHERE status = 'Delivered') AS HUGEINT)) + count(revenue) FILTER (WHERE status = 'Delivered'))
            // nullif(2 * count(revenue) FILTER (WHERE status = 'Delivered'), 0)) AS DOUBLE) / 100 AS avg_order_value,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_orders,
       round(100.0 * count(DISTINCT order_id) FILTER (WHERE status = 'Delivered')
             / nullif(count(DISTINCT order_id), 0), 2) AS delivered_pct,
       round(100.0 * count(*) FILTER (WHERE status = 'Cancelled') / nullif(count(DISTINCT order_id), 0), 1)
           AS cancelled_pct
FROM order_records
"""


def category_cost_breakdown(t: Tables) -> DataFrame:
    c = delivered(t.orders).groupBy("category").agg(
        F.sum("revenue").alias("rev"), F.sum("cogs").alias("cogs_sum"),
        F.sum(F.col("revenue") - F.col("cogs")).alias("profit"))
    return c.select("category", money("rev", 0).alias("revenue"), money("cogs_sum", 0).alias("cogs"),
                    money("profit", 0).alias("profit")) \
        .orderBy(F.col("revenue").desc_nulls_last(), *_asc("category"))


CATEGORY_COST_BREAKDOWN_SQL = """
SELECT category, round(sum(revenue), 0)::DOUBLE AS revenue, round(sum(cogs), 0)::DOUBLE AS cogs,
       round(sum(revenue - cogs), 0)::DOUBLE AS profit
FROM order_records WHERE status = 'Delivered' GROUP BY category
"""


def order_funnel(t: Tables) -> DataFrame:
    stage = None
    for i, name in enumerate(FUNNEL_STAGES, start=1):
        test = F.col("status") == F.lit(name)
        stage = F.when(test, F.lit(i)) if stage is None else stage.when(test, F.lit(i))
    counts = t.orders.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    # One row per status value, so the unpartitioned window is small.
    w = Window.orderBy(F.col("stage").asc_nulls_last(), F.col("status").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = counts.withColumn("stage", stage.cast("int"))
    return staged.select("stage", "status", "n",
                         pct("n", F.first("n").over(w), 2).alias("pct_of_initial")) \
        .orderBy(F.col("stage").asc_nulls_last(), F.col("status").asc_nulls_last())


ORDER_FUNNEL_SQL = """
WITH c AS (SELECT status, count(*) AS n,
                  CAST(CASE status WHEN 'Delivered' THEN 1 WHEN 'Shipped' THEN 2 WHEN 'Processing' THEN 3
                       WHEN 'Cancelled' THEN 4 END AS INTEGER) AS stage
           FROM order_records GROUP BY status)
SELECT stage, status, n,
       round(100.0 * n / first(n) OVER (ORDER BY stage NULLS LAST, status NULLS LAST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 2)
           AS pct_of_initial
FROM c
"""


def daily_order_volume(t: Tables) -> DataFrame:
    d = t.orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"),
                                           F.sum("revenue").alias("rev"))
    return d.select(
        "order_date", "orders", money("rev", 0).alias("revenue"),
        weekday_monday0("order_date").alias("dow"),
        iso_week("order_date").alias("week"),
        F.year("order_date").alias("year"),
    ).orderBy(F.col("order_date").asc_nulls_last())


DAILY_ORDER_VOLUME_SQL = """
SELECT order_date, count(*) AS orders, round(sum(revenue), 0)::DOUBLE AS revenue,
       CAST(isodow(order_date) - 1 AS INTEGER) AS dow, CAST(weekofyear(order_date) AS INTEGER) AS week,
       CAST(year(order_date) AS INTEGER) AS year
FROM order_records GROUP BY order_date
"""


def calendar_heatmap(t: Tables, year: int = 2024) -> DataFrame:
    """Weekday x ISO-week order counts for one calendar year, zero-filled.

    Rows are first counted per (weekday, week) cell, at most 7 x 53 groups,
    then pivoted over the fixed list of week numbers (no extra job to discover
    pivot values).  A fixed seven-row weekday frame guarantees every weekday.
    """
    rows = t.orders.select("order_date").filter(year_range("order_date", year))
    cells = rows.groupBy(weekday_monday0("order_date").alias("dow"),
                         iso_week("order_date").alias("week")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = cells.groupBy("dow").pivot("week", list(range(1, 54))).agg(F.first("n"))
    spark = t.orders.sparkSession
    days = spark.createDataFrame([(i, n) for i, n in enumerate(DAY_NAMES)], "dow int, day_name string")
    # Seven rows on each side: a broadcast of the aggregated grid is bounded.
    out = days.join(F.broadcast(grid), "dow", "left")
    return out.select("dow", "day_name",
                      *[F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(f"w{k}")
                        for k in range(1, 54)]).orderBy("dow")


CALENDAR_HEATMAP_SQL = (
    "WITH d AS (SELECT * FROM (VALUES (0,'Mon'),(1,'Tue'),(2,'Wed'),(3,'Thu'),(4,'Fri'),(5,'Sat'),"
    "(6,'Sun')) v(dow, day_name)), c AS (SELECT isodow(order_date) - 1 AS dow, weekofyear(order_date)"
    " AS week FROM order_records WHERE year(order_date) = 2024) SELECT CAST(d.dow AS INTEGER) AS dow,"
    " d.day_name, "
    + ", ".join(f"count(c.week) FILTER (WHERE c.week = {k}) AS w{k}" for k in range(1, 54))
    + " FROM d LEFT JOIN c ON c.dow = d.dow GROUP BY d.dow, d.day_name")


def product_explorer(t: Tables, category: str | None = None, n: int | None = 12) -> DataFrame:
    v = views.product_performance(t)
    if category is not None:
        v = v.filter(F.col("category") == F.lit(category))
    v = v.orderBy(F.col("revenue").desc_nulls_last(),
                  *_asc("product_id", "product_name", "category", "sub_category"))
    if n is not None:
        v = v.limit(n)
    return v.select("product_name", "category", "sub_category", "orders", "units_sold", "revenue",
                    "gross_profit", "margin_pct", "avg_discount_pct")


def category_options(t: Tables) -> DataFrame:
    cats = views.product_performance(t).select("category").filter(F.col("category").isNotNull()) \
        .distinct()
    # One row per category; Spark orders strings by UTF-8 bytes, which is code point order.
    numbered = cats.select(F.row_number().over(Window.orderBy("category")).cast("int")
                           .alias("position"), "category")
    spark = t.orders.sparkSession
    return spark.createDataFrame([(0, "All")], "position int, category string") \
        .unionByName(numbered).orderBy("position")


def category_treemap(t: Tables) -> DataFrame:
    v = views.product_performance(t)
    leaves = v.groupBy("category", "sub_category").agg(
        F.round(F.sum(exact("revenue", 2)), 0).alias("revenue"),
        F.round(F.sum(exact("gross_profit", 2)), 0).alias("profit"))
    parents = leaves.groupBy("category").agg(F.sum("revenue").alias("revenue"),
                                             F.sum("profit").alias("profit"))
    out = leaves.select(F.lit("sub_category").alias("level"), "category", "sub_category",
                        "revenue", "profit") \
        .unionByName(parents.select(F.lit("category").alias("level"), "category",
                                    F.lit(None).cast("string").alias("sub_category"),
                                    "revenue", "profit"))
    return out.select("level", "category", "sub_category",
                      F.col("revenue").cast("double").alias("revenue"),
                      F.col("profit").cast("double").alias("profit"))


def supplier_risk(t: Tables, high_below: float = 85.0, medium_below: float = 92.0) -> DataFrame:
    v = views.supplier_scorecard_view(t)
    risk = tier("on_time_rate_pct", [(high_below, "HIGH"), (medium_below, "MEDIUM")], "LOW")
    return v.select("supplier_id", "supplier_name", "supplier_country", "supplier_category",
                    "on_time_rate_pct", "avg_delay_days", "total_shipments", "total_shipping_cost",
                    "revenue_handled", "reliability_score", risk.alias("risk")) \
        .orderBy(F.col("on_time_rate_pct").asc_nulls_last(), *_asc("supplier_id"))


def supplier_kpis(t: Tables) -> DataFrame:
    r = supplier_risk(t)
    one = r.agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count_distinct("supplier_country").alias("countries"),
        mean("on_time_rate_pct", 1).alias("avg_otr"),
        F.count_if(F.col("risk") == F.lit("HIGH")).alias("high_risk"),
        F.sum(exact("total_shipping_cost", 2)).alias("cost"))
    return one.select("suppliers", "countries", "avg_otr", "high_risk",
                      pct("high_risk", "suppliers", 0).alias("high_risk_pct"),
                      ratio("cost", F.lit(1_000_000), 2).alias("shipping_cost_m"))


def supplier_category_flow(t: Tables, min_revenue: float = 100000, n: int | None = 30) -> DataFrame:
    g = delivered(t.orders).groupBy("supplier_name", "category").agg(F.sum("revenue").alias("rev"))
    kept = g.filter(F.col("rev") > F.lit(min_revenue)) \
        .select("supplier_name", "category", money("rev", 0).alias("revenue")) \
        .orderBy(F.col("revenue").desc_nulls_last(), *_asc("supplier_name", "category"))
    return kept.limit(n) if n is not None else kept


SUPPLIER_CATEGORY_FLOW_SQL = """
SELECT supplier_name, category, round(sum(revenue), 0)::DOUBLE AS revenue
FROM order_records WHERE status = 'Delivered'
GROUP BY supplier_name, category HAVING sum(revenue) > 100000
ORDER BY round(sum(revenue), 0) DESC NULLS LAST, supplier_name NULLS LAST, category NULLS LAST
LIMIT 30
"""


def flow_graph_index(t: Tables, min_revenue: float = 100000, n: int | None = 30) -> DataFrame:
    """Number flow nodes from 0: suppliers first, then categories, by first appearance."""
    edges = supplier_category_flow(t, min_revenue, n)
    # The edge list is capped by n (a top-n chart); numbering works on it alone.
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), *_asc("supplier_name", "category"))
    e = edges.withColumn("pos", F.row_number().over(order))
    sup = e.groupBy("supplier_name").agg(F.min("pos").alias("first"))
    sup = sup.select(F.col("supplier_name").alias("s_label"),
                     (F.row_number().over(Window.orderBy("first")) - 1).alias("source"))
    n_sup = sup.agg(F.count(F.lit(1)).alias("n_sup"))
    cat = e.groupBy("category").agg(F.min("pos").alias("first"))
    cat = cat.crossJoin(n_sup).select(
        F.col("category").alias("c_label"),
        (F.row_number().over(Window.orderBy("first")) - 1 + F.col("n_sup")).alias("target"))
    out = e.join(sup, e["supplier_name"].eqNullSafe(sup["s_label"])) \
           .join(cat, e["category"].eqNullSafe(cat["c_label"]))
    return out.select(F.col("source").cast("int"), F.col("supplier_name").alias("source_label"),
                      F.col("target").cast("int"), F.col("category").alias("target_label"),
                      F.col("revenue").alias("value")).orderBy("source", "target")


def carrier_bands(t: Tables, low_below: float = 90.0, mid_below: float = 95.0) -> DataFrame:
    v = views.carrier_performance_view(t)
    band = F.when(F.col("on_time_pct").isNotNull(),
                  tier("on_time_pct", [(low_below, "low"), (mid_below, "mid")], "high"))
    return v.withColumn("band", band).orderBy(F.col("on_time_pct").desc_nulls_last(), *_asc("carrier"))


def region_delivery_profile(t: Tables) -> DataFrame:
    """Means per region over delivered fulfilment rows (order row x shipment, or the order alone).

    Each side is first reduced to distinct rows with a count, so re-sent copies
    collapse before the join; a fulfilment row's weight is the product of the
    two counts (an order without a shipment counts once per order row).
    """
    o = delivered(t.orders).groupBy("order_id", "region", "order_date") \
        .agg(F.count(F.lit(1)).alias("_w_o"))
    s = t.shipments.filter(F.col("order_id").isNotNull()) \
        .groupBy("order_id", "actual_delivery", "delay_days", "shipment_cost") \
        .agg(F.count(F.lit(1)).alias("_w_s"))
    j = o.join(s, "order_id", "left") \
        .withColumn(PAIR_WEIGHT, F.col("_w_o") * F.coalesce(F.col("_w_s"), F.lit(1)))
    days = F.datediff("actual_delivery", "order_date")
    delay = nan_to_null("delay_days").cast("int")
    r = j.groupBy("region").agg(
        pairs_sum(days).alias("days_sum"), pairs_nonnull(days).alias("days_n"),
        pairs_sum(delay).alias("delay_sum"), pairs_nonnull(delay).alias("delay_n"),
        pairs_sum(F.col("shipment_cost")).alias("cost_sum"),
        pairs_nonnull(F.col("shipment_cost")).alias("cost_n"),
        pairs_count().alias("shipments"))
    return r.select("region", ratio("days_sum", "days_n", 1).alias("avg_days"),
                    ratio("delay_sum", "delay_n", 2).alias("avg_delay"),
                    ratio("cost_sum", "cost_n", 2).alias("avg_cost"), "shipments") \
        .orderBy(F.col("avg_days").desc_nulls_last(), *_asc("region"))


REGION_DELIVERY_PROFILE_SQL = """
SELECT o.region, CAST(sign(CAST(sum((s.actual_delivery - o.order_date) * 10) AS HUGEINT)) * ((2 * abs(CAST(sum((s.actual_delivery - o.order_date) * 10) AS HUGEINT)) + count(s.actual_delivery - o.order_date)) // nullif(2 * count(s.actual_delivery - o.order_date), 0)) AS DOUBLE) / 10 AS avg_days,
       CAST(sign(CAST(sum((CAST(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END AS INTEGER)) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CAST(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END AS INTEGER)) * 100) AS HUGEINT)) + count(CAST(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END AS INTEGER))) // nullif(2 * count(CAST(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END AS INTEGER)), 0)) AS DOUBLE) / 100
           AS avg_delay,
       CAST(sign(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((s.shipment_cost) * 100) AS HUGEINT)) + count(s.shipment_cost)) // nullif(2 * count(s.shipment_cost), 0)) AS DOUBLE) / 100::DOUBLE AS avg_cost, count(*) AS shipments
FROM order_records o LEFT JOIN shipment_records s ON o.order_id = s.order_id
WHERE o.status = 'Delivered' GROUP BY o.region
"""


def logistics_kpis(t: Tables) -> DataFrame:
    v = views.carrier_performance_view(t)
    best_w = Window.orderBy(F.col("on_time_pct").desc_nulls_last(), F.col("carrier").asc_nulls_last())
    worst_w = Window.orderBy(F.col("on_time_pct").asc_nulls_last(), F.col("carrier").asc_nulls_last())
    # One row per carrier; the unpartitioned windows only rank carriers.
    ranked = v.withColumn("best_rank", F.row_number().over(best_w)) \
              .withColumn("worst_rank", F.row_number().over(worst_w))
    one = ranked.agg(
        F.max(F.when(F.col("best_rank") == 1, F.struct(
            F.col("carrier"), F.col("on_time_pct"), F.col("avg_shipment_cost"),
            F.col("total_shipments")))).alias("best"),
        F.max(F.when(F.col("worst_rank") == 1, F.struct(F.col("carrier"), F.col("on_time_pct"))))
        .alias("worst"),
        mean("avg_shipment_cost", 2).alias("avg_shipment_cost"),
        F.sum(exact("total_shipment_cost", 2)).alias("spend"))
    return one.select(
        F.col("best.carrier").alias("best_carrier"), F.col("best.on_time_pct").alias("best_pct"),
        F.col("best.avg_shipment_cost").alias("best_avg_cost"),
        F.col("best.total_shipments").alias("best_shipments"),
        F.col("worst.carrier").alias("worst_carrier"), F.col("worst.on_time_pct").alias("worst_pct"),
        "avg_shipment_cost", ratio("spend", F.lit(1_000_000), 2).alias("spend_m"))


def carrier_alerts(t: Tables, target: float = 92.0, danger_below: float = 85.0) -> DataFrame:
    v = views.carrier_performance_view(t).filter(F.col("on_time_pct") < F.lit(target))
    sev = F.when(F.col("on_time_pct") < F.lit(danger_below), F.lit("danger")).otherwise(F.lit("warning"))
    return v.select("carrier", "on_time_pct", "avg_delay_days", "avg_shipment_cost",
                    sev.alias("severity")).orderBy("on_time_pct")


def monthly_series(t: Tables) -> DataFrame:
    """Revenue, profit and orders by month, for the trend chart."""
    return views.monthly_revenue(t).select("month", "revenue", "gross_profit", "orders")


SUPPLIER_RISK_SQL = f"""
SELECT supplier_id, supplier_name, supplier_country, supplier_category, on_time_rate_pct, avg_delay_days,
       total_shipments, total_shipping_cost, revenue_handled, reliability_score,
       CASE WHEN on_time_rate_pct < 85 THEN 'HIGH' WHEN on_time_rate_pct < 92 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk
FROM ({views.SUPPLIER_SCORECARD_VIEW_SQL})
"""

SUPPLIER_KPIS_SQL = f"""
SELECT count(*) AS suppliers, count(DISTINCT supplier_country) AS countries,
       {exact_mean_sql('on_time_rate_pct', 1)} AS avg_otr,
       count(*) FILTER (WHERE risk = 'HIGH') AS high_risk,
       CAST((2 * 100 * count(*) FILTER (WHERE risk = 'HIGH') + count(*)) // nullif(2 * count(*), 0)
            AS DOUBLE) AS high_risk_pct,
       CAST((2 * CAST(sum(round(total_shipping_cost * 100)) AS HUGEINT) + 1000000) // 2000000 AS DOUBLE)
           / 100 AS shipping_cost_m
FROM ({SUPPLIER_RISK_SQL})
"""

CARRIER_BANDS_SQL = f"""
SELECT *, CASE WHEN on_time_pct IS NULL THEN NULL WHEN on_time_pct < 90 THEN 'low'
               WHEN on_time_pct < 95 THEN 'mid' ELSE 'high' END AS band
FROM ({views.CARRIER_PERFORMANCE_VIEW_SQL})
"""

CARRIER_ALERTS_SQL = f"""
SELECT carrier, on_time_pct, avg_delay_days, avg_shipment_cost,
       CASE WHEN on_time_pct < 85 THEN 'danger' ELSE 'warning' END AS severity
FROM ({views.CARRIER_PERFORMANCE_VIEW_SQL}) WHERE on_time_pct < 92
"""

LOGISTICS_KPIS_SQL = f"""
WITH v AS ({views.CARRIER_PERFORMANCE_VIEW_SQL}),
b AS (SELECT carrier, on_time_pct, avg_shipment_cost, total_shipments FROM v
      ORDER BY on_time_pct DESC NULLS LAST, carrier NULLS LAST LIMIT 1),
w AS (SELECT carrier, on_time_pct FROM v ORDER BY on_time_pct NULLS LAST, carrier NULLS LAST LIMIT 1),
a AS (SELECT {exact_mean_sql('avg_shipment_cost', 2)} AS avg_shipment_cost,
             CAST((2 * CAST(sum(round(total_shipment_cost * 100)) AS HUGEINT) + 1000000) // 2000000
                  AS DOUBLE) / 100 AS spend_m FROM v)
SELECT b.carrier AS best_carrier, b.on_time_pct AS best_pct, b.avg_shipment_cost AS best_avg_cost,
       b.total_shipments AS best_shipments, w.carrier AS worst_carrier, w.on_time_pct AS worst_pct,
       a.avg_shipment_cost, CASE WHEN b.carrier IS NULL AND w.carrier IS NULL AND
       (SELECT count(*) FROM v) = 0 THEN NULL ELSE a.spend_m END AS spend_m
FROM a LEFT JOIN b ON true LEFT JOIN w ON true
"""

GLOBAL_KPI_TICKER_SQL = f"""
WITH h AS (SELECT CAST(sum(revenue * 100) AS HUGEINT) AS rev_c, sum(revenue) AS rev,
                  sum(revenue - cogs) AS profit, count(DISTINCT order_id) AS orders
           FROM order_records WHERE status = 'Delivered'),
s AS (SELECT {exact_mean_sql('on_time_rate_pct', 1)} AS otr FROM ({views.SUPPLIER_SCORECARD_VIEW_SQL})),
c AS (SELECT {exact_mean_sql('on_time_pct', 1)} AS carrier_otr
      FROM ({views.CARRIER_PERFORMANCE_VIEW_SQL}))
SELECT CAST(sign(rev_c) * ((2 * abs(rev_c) + 1000000) // 2000000) AS DOUBLE) / 100 AS rev_m,
       round(100 * profit / nullif(rev, 0), 2) AS margin, orders, otr, carrier_otr,
       otr >= 90 AS otr_ok, carrier_otr >= 90 AS carrier_otr_ok
FROM h, s, c
"""

CATEGORY_TREEMAP_SQL = f"""
WITH leaves AS (SELECT category, sub_category, round(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS revenue,
                       round(sum(CAST(gross_profit AS DECIMAL(38,2))), 0) AS profit
                FROM ({views.PRODUCT_PERFORMANCE_SQL}) GROUP BY ALL)
SELECT 'sub_category' AS level, category, sub_category, revenue::DOUBLE AS revenue,
       profit::DOUBLE AS profit FROM leaves
UNION ALL
SELECT 'category', category, NULL, sum(revenue)::DOUBLE, sum(profit)::DOUBLE FROM leaves GROUP BY category
"""

PRODUCT_EXPLORER_SQL = f"""
SELECT product_name, category, sub_category, orders, units_sold, revenue, gross_profit, margin_pct,
       avg_discount_pct
FROM ({views.PRODUCT_PERFORMANCE_SQL})
ORDER BY revenue DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST,
         sub_category NULLS LAST
LIMIT 12
"""

CATEGORY_OPTIONS_SQL = f"""
SELECT 0 AS position, 'All' AS category
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER), category
FROM (SELECT DISTINCT category FROM ({views.PRODUCT_PERFORMANCE_SQL}) WHERE category IS NOT NULL)
"""

MONTHLY_SERIES_SQL = f"""
SELECT month, revenue, gross_profit, orders FROM ({views.MONTHLY_REVENUE_SQL})
"""

FLOW_GRAPH_INDEX_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, supplier_name NULLS LAST,
                                                  category NULLS LAST) AS pos
           FROM ({SUPPLIER_CATEGORY_FLOW_SQL})),
s AS (SELECT supplier_name, row_number() OVER (ORDER BY min(pos)) - 1 AS id FROM e GROUP BY supplier_name),
c AS (SELECT category, row_number() OVER (ORDER BY min(pos)) - 1 + (SELECT count(*) FROM s) AS id
      FROM e GROUP BY category)
SELECT CAST(s.id AS INTEGER) AS source, e.supplier_name AS source_label, CAST(c.id AS INTEGER) AS target,
       e.category AS target_label, e.revenue AS value
FROM e JOIN s ON e.supplier_name IS NOT DISTINCT FROM s.supplier_name
JOIN c ON e.category IS NOT DISTINCT FROM c.category
"""
