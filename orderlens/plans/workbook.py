"""Workbook calculations and sheets built on the views.

Calculated fields add a tier or status column to a view; sheets re-aggregate
view rows the way a BI tool does: sums of already-rounded figures and
unweighted means of per-row rates, rounded to four places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import exact, exact_mean_sql, mean, ratio, tier
from orderlens.plans import views
from orderlens.sources.tables import Tables


def _asc(*names: str) -> list:
    return [F.col(n).asc_nulls_last() for n in names]


def _sum4(c: str) -> F.Column:
    return F.round(F.sum(exact(c)), 4).cast("double")


def calc_mom_growth(t: Tables) -> DataFrame:
    v = views.monthly_revenue(t).select("month", "revenue")
    # One row per month, so the unpartitioned window is small.
    w = Window.orderBy(F.col("month").asc_nulls_last())
    cur = F.coalesce(exact("revenue", 2), F.lit(0))
    prev = F.lag(cur).over(w)
    return v.select("month", "revenue",
                    ratio(cur - prev, F.abs(prev), 4, factor=100).alias("mom_growth_pct")) \
        .orderBy(F.col("month").asc_nulls_last())


def calc_profit_tier(t: Tables, high_from: float = 45.0, mid_from: float = 30.0) -> DataFrame:
    v = views.product_performance(t)
    label = tier("margin_pct", [(high_from, "High (>=45%)"), (mid_from, "Mid (30-44%)")],
                 "Low (<30%)", strict=False)
    return v.withColumn("profit_tier", label)


def calc_risk_tier(t: Tables, high_below: float = 85.0, medium_below: float = 92.0) -> DataFrame:
    v = views.supplier_scorecard_view(t)
    label = tier("on_time_rate_pct", [(high_below, "HIGH RISK"), (medium_below, "MEDIUM")],
                 "ON TARGET")
    return v.withColumn("risk_tier", label)


def calc_carrier_status(t: Tables, target: float = 92.0) -> DataFrame:
    v = views.carrier_performance_view(t)
    status = F.when(F.col("on_time_pct") >= F.lit(target), F.lit("On Target")) \
        .otherwise(F.lit("Below Target"))
    return v.withColumn("vs_target", status)


def sheet_revenue_trend(t: Tables) -> DataFrame:
    """Sums per month, ascending."""
    v = views.monthly_revenue(t)
    return v.groupBy("month").agg(_sum4("revenue").alias("revenue"),
                                  _sum4("gross_profit").alias("gross_profit"),
                                  F.sum("orders").alias("orders")) \
        .orderBy(F.col("month").asc_nulls_last())


def sheet_top_products(t: Tables) -> DataFrame:
    v = calc_profit_tier(t)
    g = v.groupBy("product_name", "category", "profit_tier").agg(
        _sum4("revenue").alias("revenue"), _sum4("gross_profit").alias("gross_profit"))
    return g.orderBy(F.col("revenue").desc_nulls_last(),
                     *_asc("product_name", "category", "profit_tier"))


def sheet_supplier_on_time(t: Tables) -> DataFrame:
    v = calc_risk_tier(t)
    g = v.groupBy("supplier_name", "risk_tier").agg(
        mean("on_time_rate_pct", 4).alias("on_time_rate_pct"),
        mean("avg_delay_days", 4).alias("avg_delay_days"),
        _sum4("revenue_handled").alias("revenue_handled"))
    return g.orderBy(F.col("on_time_rate_pct").asc_nulls_last(), *_asc("supplier_name", "risk_tier"))


def sheet_regional_revenue(t: Tables) -> DataFrame:
    v = views.regional_summary(t)
    g = v.groupBy("region", "segment").agg(
        _sum4("revenue").alias("revenue"), _sum4("gross_profit").alias("gross_profit"),
        mean("margin_pct", 4).alias("margin_pct"))
    return g.orderBy(F.col("revenue").desc_nulls_last(), *_asc("region", "segment"))


def sheet_carrier_cost_reliability(t: Tables) -> DataFrame:
    v = calc_carrier_status(t)
    return v.groupBy("carrier", "vs_target").agg(
        mean("on_time_pct", 4).alias("on_time_pct"),
        mean("avg_shipment_cost", 4).alias("avg_shipment_cost"),
        F.sum("total_shipments").alias("total_shipments"))


def sheet_revenue_vs_margin(t: Tables) -> DataFrame:
    v = views.product_performance(t)
    return v.groupBy("product_name", "category").agg(
        _sum4("revenue").alias("revenue"), mean("margin_pct", 4).alias("margin_pct"),
        F.sum("units_sold").alias("units_sold"))


def sheet_margin_by_category(t: Tables) -> DataFrame:
    v = views.product_performance(t)
    g = v.groupBy("category").agg(mean("margin_pct", 4).alias("margin_pct"),
                                  _sum4("revenue").alias("revenue"))
    return g.orderBy(F.col("margin_pct").desc_nulls_last(), *_asc("category"))


CALC_PROFIT_TIER_SQL = f"""
SELECT *, CASE WHEN margin_pct >= 45 THEN 'High (>=45%)' WHEN margin_pct >= 30 THEN 'Mid (30-44%)'
               ELSE 'Low (<30%)' END AS profit_tier
FROM ({views.PRODUCT_PERFORMANCE_SQL})
"""

CALC_RISK_TIER_SQL = f"""
SELECT *, CASE WHEN on_time_rate_pct < 85 THEN 'HIGH RISK' WHEN on_time_rate_pct < 92 THEN 'MEDIUM'
               ELSE 'ON TARGET' END AS risk_tier
FROM ({views.SUPPLIER_SCORECARD_VIEW_SQL})
"""

CALC_CARRIER_STATUS_SQL = f"""
SELECT *, CASE WHEN on_time_pct >= 92 THEN 'On Target' ELSE 'Below Target' END AS vs_target
FROM ({views.CARRIER_PERFORMANCE_VIEW_SQL})
"""

CALC_MOM_GROWTH_SQL = f"""
WITH m AS (SELECT month, revenue, CAST(round(coalesce(revenue, 0) * 100) AS HUGEINT) AS c
           FROM ({views.MONTHLY_REVENUE_SQL})),
l AS (SELECT *, lag(c) OVER (ORDER BY month NULLS LAST) AS p FROM m)
SELECT month, revenue,
       CAST(sign((c - p) * 100) * ((2 * abs((c - p) * 100) * 10000 + abs(p)) // nullif(2 * abs(p), 0))
            AS DOUBLE) / 10000 AS mom_growth_pct
FROM l
"""

SHEET_TOP_PRODUCTS_SQL = f"""
SELECT product_name, category, profit_tier, round(sum(revenue), 4) AS revenue,
       round(sum(gross_profit), 4) AS gross_profit
FROM ({CALC_PROFIT_TIER_SQL}) GROUP BY ALL
"""

SHEET_SUPPLIER_ON_TIME_SQL = f"""
SELECT supplier_name, risk_tier, {exact_mean_sql('on_time_rate_pct', 4)} AS on_time_rate_pct,
       {exact_mean_sql('avg_delay_days', 4)} AS avg_delay_days,
       round(sum(revenue_handled), 4) AS revenue_handled
FROM ({CALC_RISK_TIER_SQL}) GROUP BY ALL
"""

SHEET_REGIONAL_REVENUE_SQL = f"""
SELECT region, segment, round(sum(revenue), 4) AS revenue, round(sum(gross_profit), 4) AS gross_profit,
       {exact_mean_sql('margin_pct', 4)} AS margin_pct
FROM ({views.REGIONAL_SUMMARY_SQL}) GROUP BY ALL
"""

SHEET_CARRIER_COST_RELIABILITY_SQL = f"""
SELECT carrier, vs_target, {exact_mean_sql('on_time_pct', 4)} AS on_time_pct,
       {exact_mean_sql('avg_shipment_cost', 4)} AS avg_shipment_cost,
       sum(total_shipments)::BIGINT AS total_shipments
FROM ({CALC_CARRIER_STATUS_SQL}) GROUP BY ALL
"""

SHEET_REVENUE_VS_MARGIN_SQL = f"""
SELECT product_name, category, round(sum(revenue), 4) AS revenue,
       {exact_mean_sql('margin_pct', 4)} AS margin_pct, sum(units_sold)::BIGINT AS units_sold
FROM ({views.PRODUCT_PERFORMANCE_SQL}) GROUP BY ALL
"""

SHEET_MARGIN_BY_CATEGORY_SQL = f"""
SELECT category, {exact_mean_sql('margin_pct', 4)} AS margin_pct, round(sum(revenue), 4) AS revenue
FROM ({views.PRODUCT_PERFORMANCE_SQL}) GROUP BY ALL
"""

SHEET_REVENUE_TREND_SQL = f"""
SELECT month, round(sum(revenue), 4) AS revenue, round(sum(gross_profit), 4) AS gross_profit,
       sum(orders)::BIGINT AS orders
FROM ({views.MONTHLY_REVENUE_SQL}) GROUP BY ALL
"""
