"""Datasets for the written business report and its anomaly scan.

``kpi_snapshot`` bundles the six report tables into one nested record and its
JSON text, which is what a report writer consumes.  The rule-based checks a
report states in prose (risk flags, anomaly alerts, highlights) are computed
here as small tables so that they can be tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_start
from orderlens.functions.measures import delivered, exact, margin, money, nan_to_null, pct, ratio
from orderlens.operators.joins import (pairs_count, pairs_count_if, pairs_nonnull, pairs_sum,
                                      weighted_delivered_pairs)
from orderlens.plans import views
from orderlens.session import shared_dir
from orderlens.sources.tables import Tables


def _asc(*names: str) -> list:
    return [F.col(n).asc_nulls_last() for n in names]


# Grouping columns of the shared report sums; a level names which one is grouped.
SUMMARY_KEYS = ["product_name", "region", "month"]
LEVEL_OF = {"total": 7, "product_name": 3, "region": 5, "month": 6}


def _delivered_rows(t: Tables) -> DataFrame:
    return delivered(t.orders).select("revenue", "product_name", "region",
                                      month_start("order_date").alias("month"))


def report_sums(t: Tables) -> DataFrame:
    """Delivered revenue for the whole table, per product name, per region and per month.

    One scan and one aggregation (grouping sets) serve every report dataset
    built on order rows; ``level`` tells the groupings apart (see LEVEL_OF).
    """
    sets = [[], ["product_name"], ["region"], ["month"]]
    return _delivered_rows(t).groupingSets(sets, *SUMMARY_KEYS).agg(
        F.grouping_id().alias("level"), F.sum("revenue").alias("revenue_sum"))


def _level(sums: DataFrame, name: str) -> DataFrame:
    return sums.filter(F.col("level") == F.lit(LEVEL_OF[name]))


def _kpis_from(d: DataFrame) -> DataFrame:
    return d.select(
        money("revenue_sum").alias("gross_revenue"),
        money("cogs_sum").alias("total_cogs"),
        money("profit_sum").alias("gross_profit"),
        margin("profit_sum", "revenue_sum").alias("margin_pct"),
        F.col("orders").alias("total_orders"),
        ratio("revenue_sum", "revenue_n", 2).alias("avg_order_value"),
    )


def report_kpis(t: Tables) -> DataFrame:
    return _kpis_from(delivered(t.orders).agg(*views.sales_sums(),
                                              F.count("revenue").alias("revenue_n")))


REPORT_KPIS_SQL = """
SELECT round(sum(revenue), 2)::DOUBLE AS gross_revenue, round(sum(cogs), 2)::DOUBLE AS total_cogs,
       round(sum(revenue - cogs), 2)::DOUBLE AS gross_profit,
       round(100 * sum(revenue - cogs) / nullif(sum(revenue), 0), 2) AS margin_pct,
       count(DISTINCT order_id) AS total_orders, CAST(sign(CAST(sum((revenue) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((revenue) * 100) AS HUGEINT)) + count(revenue)) // nullif(2 * count(revenue), 0)) AS DOUBLE) / 100::DOUBLE AS avg_order_value
FROM order_records WHERE status = 'Delivered'
"""


def _top_products_from(g: DataFrame, n: int) -> DataFrame:
    return g.orderBy(F.col("revenue_sum").desc_nulls_last(), *_asc("product_name")).limit(n) \
        .select("product_name", money("revenue_sum").alias("revenue"))


def report_top_products(t: Tables, n: int = 5) -> DataFrame:
    g = delivered(t.orders).groupBy("product_name").agg(F.sum("revenue").alias("revenue_sum"))
    return _top_products_from(g, n)


REPORT_TOP_PRODUCTS_SQL = """
SELECT product_name, round(sum(revenue), 2)::DOUBLE AS revenue
FROM order_records WHERE status = 'Delivered' GROUP BY product_name
ORDER BY sum(revenue) DESC NULLS LAST, product_name NULLS LAST LIMIT 5
"""


def _regions_from(g: DataFrame) -> DataFrame:
    return g.select("region", money("revenue_sum").alias("revenue")) \
        .orderBy(F.col("revenue").desc_nulls_last(), *_asc("region"))


def report_regions(t: Tables) -> DataFrame:
    return _regions_from(delivered(t.orders).groupBy("region")
                         .agg(F.sum("revenue").alias("revenue_sum")))


REPORT_REGIONS_SQL = """
SELECT region, round(sum(revenue), 2)::DOUBLE AS revenue
FROM order_records WHERE status = 'Delivered' GROUP BY region
"""


def supplier_name_rates(t: Tables) -> DataFrame:
    """Per supplier name over delivered pairs: mean delay and on-time rate (one place)."""
    pairs = weighted_delivered_pairs(t.orders, t.shipments, ["supplier_name"],
                                     ["on_time", "delay_days"])
    delay = nan_to_null("delay_days")
    g = pairs.groupBy("supplier_name").agg(
        pairs_sum(delay.cast("decimal(20,4)")).alias("delay_sum"),
        pairs_nonnull(delay).alias("delay_n"),
        pairs_count_if(F.col("on_time")).alias("on_time_n"), pairs_count().alias("pairs"))
    return g.select("supplier_name", ratio("delay_sum", "delay_n", 2).alias("avg_delay"),
                    pct("on_time_n", "pairs", 1).alias("on_time_pct"))


def report_worst_suppliers(t: Tables, n: int | None = 5) -> DataFrame:
    r = supplier_name_rates(t).orderBy(F.col("on_time_pct").asc_nulls_last(), *_asc("supplier_name"))
    return r.limit(n) if n is not None else r


REPORT_WORST_SUPPLIERS_SQL = """
SELECT o.supplier_name,
       CAST(sign(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END) * 100) AS HUGEINT)) + count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END)) // nullif(2 * count(CASE WHEN isnan(s.delay_days) THEN NULL ELSE s.delay_days END), 0)) AS DOUBLE) / 100 AS avg_delay,
       round(100.0 * count(*) FILTER (WHERE s.on_time) / count(*), 1) AS on_time_pct
FROM order_records o JOIN shipment_records s ON o.order_id = s.order_id
WHERE o.status = 'Delivered' GROUP BY o.supplier_name
ORDER BY on_time_pct NULLS LAST, o.supplier_name NULLS LAST LIMIT 5
"""


def report_carriers(t: Tables) -> DataFrame:
    s = t.shipments.filter(F.col("on_time").isNotNull()).groupBy("carrier").agg(
        F.count_if(F.col("on_time")).alias("on_time_n"), F.count(F.lit(1)).alias("rows"),
        F.sum("shipment_cost").alias("cost_sum"), F.count("shipment_cost").alias("cost_n"))
    return s.select("carrier", pct("on_time_n", "rows", 1).alias("on_time_pct"),
                    ratio("cost_sum", "cost_n", 2).alias("avg_cost")) \
        .orderBy(F.col("on_time_pct").desc_nulls_last(), *_asc("carrier"))


REPORT_CARRIERS_SQL = """
SELECT carrier, round(100.0 * count(*) FILTER (WHERE on_time) / count(*), 1) AS on_time_pct,
       CAST(sign(CAST(sum((shipment_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((shipment_cost) * 100) AS HUGEINT)) + count(shipment_cost)) // nullif(2 * count(shipment_cost), 0)) AS DOUBLE) / 100::DOUBLE AS avg_cost
FROM shipment_records WHERE on_time IS NOT NULL GROUP BY carrier
"""


def _recent_growth_from(monthly: DataFrame, n: int | None) -> DataFrame:
    # One row per month: the unpartitioned window is small.
    w = Window.orderBy(F.col("month").asc_nulls_last())
    m = monthly.withColumn("prev", F.lag("revenue_sum").over(w))
    g = m.filter(F.col("month").isNotNull()).select(
        "month", money("revenue_sum").alias("revenue"),
        pct(F.col("revenue_sum") - F.col("prev"), "prev").alias("mom_revenue_growth_pct")) \
        .orderBy(F.col("month").desc())
    return g.limit(n) if n is not None else g


def report_recent_growth(t: Tables, n: int | None = 3) -> DataFrame:
    return _recent_growth_from(views.monthly_sales(t.orders), n)


REPORT_RECENT_GROWTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS rev
           FROM order_records WHERE status = 'Delivered' GROUP BY 1),
l AS (SELECT *, lag(rev) OVER (ORDER BY month NULLS LAST) AS prev FROM m)
SELECT month, round(rev, 2)::DOUBLE AS revenue,
       round(100 * (rev - prev) / nullif(prev, 0), 2) AS mom_revenue_growth_pct
FROM l WHERE month IS NOT NULL ORDER BY month DESC LIMIT 3
"""


def _as_array(df: DataFrame, order: list, fields: list[str], name: str) -> DataFrame:
    """Collapse a small ranked table into one row holding an ordered array of structs."""
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    packed = ranked.agg(F.array_sort(F.collect_list(F.struct("_pos", *fields))).alias("_items"))
    return packed.select(
        F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name))


def kpi_snapshot(t: Tables) -> DataFrame:
    """One row: the report's six datasets nested, plus the whole record as JSON.

    Products, regions and months come from one grouping-sets aggregation of
    plain sums, which combine before the shuffle.  Its result holds one row per
    product name, region and month, and is checkpointed to the shared folder so
    that the three branches read it.  The headline figures count distinct
    orders, which would multiply the rows shuffled there, so they are on their own.
    """
    shared_dir(t.orders.sparkSession)
    sums = report_sums(t).checkpoint(eager=True)
    kpis = report_kpis(t).select(F.struct("gross_revenue", "total_cogs", "gross_profit",
                                          "margin_pct", "total_orders", "avg_order_value")
                                 .alias("kpis"))
    top = _as_array(_top_products_from(_level(sums, "product_name"), 5), [F.col("revenue").desc_nulls_last(),
                                             F.col("product_name").asc_nulls_last()],
                    ["product_name", "revenue"], "top_products")
    regions = _as_array(_regions_from(_level(sums, "region")), [F.col("revenue").desc_nulls_last(),
                                            F.col("region").asc_nulls_last()],
                        ["region", "revenue"], "top_regions")
    sups = _as_array(report_worst_suppliers(t), [F.col("on_time_pct").asc_nulls_last(),
                                                 F.col("supplier_name").asc_nulls_last()],
                     ["supplier_name", "avg_delay", "on_time_pct"], "suppliers")
    cars = _as_array(report_carriers(t), [F.col("on_time_pct").desc_nulls_last(),
                                          F.col("carrier").asc_nulls_last()],
                     ["carrier", "on_time_pct", "avg_cost"], "carriers")
    trend = _as_array(_recent_growth_from(_level(sums, "month"), 3), [F.col("month").desc()],
                      ["month", "revenue", "mom_revenue_growth_pct"], "mom_trend")
    # Six one-row frames side by side.
    snap = kpis.crossJoin(top).crossJoin(regions).crossJoin(sups).crossJoin(cars).crossJoin(trend)
    doc = F.to_json(F.struct("kpis", "top_products", "top_regions", "suppliers", "carriers",
                             "mom_trend"), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return snap.withColumn("snapshot_json", doc)


def report_supplier_flags(t: Tables, high_below: float = 85.0, medium_below: float = 92.0,
                          n: int | None = 5) -> DataFrame:
    r = report_worst_suppliers(t, n)
    flag = F.when(F.col("on_time_pct") < F.lit(high_below), F.lit("HIGH RISK")) \
        .when(F.col("on_time_pct") < F.lit(medium_below), F.lit("MEDIUM RISK"))
    return r.withColumn("flag", flag)


def anomaly_alerts(t: Tables, supplier_below: float = 80.0, carrier_below: float = 85.0,
                   swing_pct: float = 20.0, suppliers_n: int | None = 5,
                   months_n: int | None = 3) -> DataFrame:
    sups = report_worst_suppliers(t, suppliers_n).filter(F.col("on_time_pct") < F.lit(supplier_below)) \
        .select(F.lit("supplier").alias("kind"), F.col("supplier_name").alias("subject"),
                F.col("on_time_pct").alias("value"), F.lit(supplier_below).alias("threshold"))
    cars = report_carriers(t).filter(F.col("on_time_pct") < F.lit(carrier_below)) \
        .select(F.lit("carrier").alias("kind"), F.col("carrier").alias("subject"),
                F.col("on_time_pct").alias("value"), F.lit(carrier_below).alias("threshold"))
    months = report_recent_growth(t, months_n) \
        .filter(F.abs(F.col("mom_revenue_growth_pct")) >= F.lit(swing_pct)) \
        .select(F.lit("revenue_month").alias("kind"),
                F.date_format("month", "yyyy-MM-dd").alias("subject"),
                F.col("mom_revenue_growth_pct").alias("value"), F.lit(swing_pct).alias("threshold"))
    alerts = sups.unionByName(cars).unionByName(months)
    base = t.orders.sparkSession.createDataFrame(
        [("overall", None, None, None)],
        "kind string, subject string, value double, threshold double")
    rows = alerts.unionByName(base)
    kinds = alerts.agg(F.count_distinct("kind").alias("kinds"))
    level = F.when(F.col("kinds") >= 2, F.lit("HIGH")).when(F.col("kinds") == 1, F.lit("MEDIUM")) \
        .otherwise(F.lit("LOW"))
    # The alert list holds a handful of rows; the level is one row.
    return rows.crossJoin(kinds.select(level.alias("overall_risk")))


def report_highlights(t: Tables) -> DataFrame:
    """The report's checkable findings, from the shared report sums (one scan of the orders)."""
    spark = t.orders.sparkSession
    shared_dir(spark)
    sums = report_sums(t).checkpoint(eager=True)
    share = _top_products_from(_level(sums, "product_name"), 5) \
        .agg(F.sum(exact("revenue", 2)).alias("top")) \
        .crossJoin(_level(sums, "total").agg(exact(F.max("revenue_sum"), 2).alias("total"))) \
        .select(F.lit("top5_revenue_share").alias("finding"),
                F.lit(None).cast("string").alias("subject"),
                pct("top", "total", 2).alias("value"))

    def extreme(df: DataFrame, finding: str, subject: str, value: str, highest: bool) -> DataFrame:
        cand = df.filter(F.col(value).isNotNull())
        key = F.col(value).desc() if highest else F.col(value).asc()
        best = cand.withColumn("_r", F.row_number().over(
            Window.orderBy(key, F.col(subject).asc_nulls_last()))).filter("_r = 1")
        slot = spark.createDataFrame([(finding,)], "finding string")
        return slot.join(best.select(F.lit(finding).alias("finding"),
                                     F.col(subject).alias("subject"),
                                     F.col(value).cast("double").alias("value")), "finding", "left")

    regions = _regions_from(_level(sums, "region"))
    carriers = report_carriers(t)
    recent = _recent_growth_from(_level(sums, "month"), 2).withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("month").desc())))
    growth = recent.agg(
        F.max(F.when(F.col("_r") == 1, F.col("mom_revenue_growth_pct"))).alias("latest"),
        F.max(F.when(F.col("_r") == 2, F.col("mom_revenue_growth_pct"))).alias("previous"))
    direction = growth.select(
        F.lit("growth_direction").alias("finding"),
        F.when(F.col("latest").isNull() | F.col("previous").isNull(), F.lit(None).cast("string"))
        .when(F.col("latest") > F.col("previous"), F.lit("accelerating"))
        .otherwise(F.lit("not accelerating")).alias("subject"),
        F.col("latest").alias("value"))
    return share.unionByName(extreme(regions, "strongest_region", "region", "revenue", True)) \
        .unionByName(extreme(regions, "weakest_region", "region", "revenue", False)) \
        .unionByName(extreme(carriers, "most_reliable_carrier", "carrier", "on_time_pct", True)) \
        .unionByName(extreme(carriers, "cheapest_carrier", "carrier", "avg_cost", False)) \
        .unionByName(direction)


REPORT_SUPPLIER_FLAGS_SQL = f"""
SELECT *, CASE WHEN on_time_pct < 85 THEN 'HIGH RISK' WHEN on_time_pct < 92 THEN 'MEDIUM RISK' END AS flag
FROM ({REPORT_WORST_SUPPLIERS_SQL})
"""

ANOMALY_ALERTS_SQL = f"""
WITH s AS ({REPORT_WORST_SUPPLIERS_SQL}), c AS ({REPORT_CARRIERS_SQL}), g AS ({REPORT_RECENT_GROWTH_SQL}),
a AS (SELECT 'supplier' AS kind, supplier_name AS subject, on_time_pct AS value, 80.0 AS threshold
      FROM s WHERE on_time_pct < 80
      UNION ALL SELECT 'carrier', carrier, on_time_pct, 85.0 FROM c WHERE on_time_pct < 85
      UNION ALL SELECT 'revenue_month', strftime(month, '%Y-%m-%d'), mom_revenue_growth_pct, 20.0
      FROM g WHERE abs(mom_revenue_growth_pct) >= 20),
k AS (SELECT count(DISTINCT kind) AS n FROM a)
SELECT x.kind, x.subject, x.value, x.threshold,
       CASE WHEN k.n >= 2 THEN 'HIGH' WHEN k.n = 1 THEN 'MEDIUM' ELSE 'LOW' END AS overall_risk
FROM (SELECT * FROM a UNION ALL SELECT 'overall', NULL, NULL, NULL) x, k
"""

REPORT_HIGHLIGHTS_SQL = f"""
WITH k AS ({REPORT_KPIS_SQL}), p AS ({REPORT_TOP_PRODUCTS_SQL}), r AS ({REPORT_REGIONS_SQL}),
c AS ({REPORT_CARRIERS_SQL}), g AS ({REPORT_RECENT_GROWTH_SQL}),
share AS (SELECT CAST(sum(round(p.revenue * 100)) AS HUGEINT) AS s,
                 (SELECT CAST(round(gross_revenue * 100) AS HUGEINT) FROM k) AS t FROM p),
findings AS (SELECT * FROM (VALUES ('strongest_region'), ('weakest_region'), ('most_reliable_carrier'),
                                   ('cheapest_carrier')) v(finding)),
best AS (
  (SELECT 'strongest_region' AS finding, region AS subject, revenue AS value FROM r
   WHERE revenue IS NOT NULL ORDER BY revenue DESC, region NULLS LAST LIMIT 1)
  UNION ALL
  (SELECT 'weakest_region', region, revenue FROM r
   WHERE revenue IS NOT NULL ORDER BY revenue, region NULLS LAST LIMIT 1)
  UNION ALL
  (SELECT 'most_reliable_carrier', carrier, on_time_pct FROM c
   WHERE on_time_pct IS NOT NULL ORDER BY on_time_pct DESC, carrier NULLS LAST LIMIT 1)
  UNION ALL
  (SELECT 'cheapest_carrier', carrier, avg_cost FROM c
   WHERE avg_cost IS NOT NULL ORDER BY avg_cost, carrier NULLS LAST LIMIT 1)),
latest AS (SELECT mom_revenue_growth_pct AS v, row_number() OVER (ORDER BY month DESC) AS rn FROM g)
SELECT 'top5_revenue_share' AS finding, NULL AS subject,
       CAST(sign(s) * ((2 * abs(s) * 10000 + t) // nullif(2 * t, 0)) AS DOUBLE) / 100 AS value FROM share
UNION ALL
SELECT f.finding, b.subject, b.value FROM findings f LEFT JOIN best b ON f.finding = b.finding
UNION ALL
SELECT 'growth_direction',
       CASE WHEN l1.v IS NULL OR l2.v IS NULL THEN NULL WHEN l1.v > l2.v THEN 'accelerating'
            ELSE 'not accelerating' END,
       l1.v
FROM (SELECT 1) one LEFT JOIN latest l1 ON l1.rn = 1 LEFT JOIN latest l2 ON l2.rn = 2
"""
