"""BI extracts: pre-aggregated tables a workbook reads from headed CSV.

The extracts follow a dataframe-library convention that differs from the SQL
views on purpose: rows with a null grouping value are dropped, counts are
non-null counts rather than distinct counts, sums over only nulls are 0,
sums are left unrounded, and shipments are taken from the completed-shipment
form (known punctuality, a missing delay read as 0) without a status filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_label, month_start
from orderlens.functions.measures import delivered, exact, margin, nan_to_null, pct, ratio
from orderlens.operators.joins import (PAIR_WEIGHT, pairs_count, pairs_nonnull,
                                      pairs_sum)
from orderlens.operators.versions import first_version
from orderlens.sources.tables import Tables


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0))


def completed_shipments(t: Tables) -> DataFrame:
    """Shipments with a known outcome, normalised: flag 1/0 and delay with missing read as 0."""
    s = t.shipments.filter(F.col("on_time").isNotNull())
    return s.select(
        "shipment_id", "order_id", "carrier",
        F.col("on_time").cast("int").alias("on_time_flag"),
        F.coalesce(nan_to_null("delay_days"), F.lit(0.0)).cast("int").alias("delay_days"),
        F.col("shipment_cost").cast("double").alias("shipment_cost"),
    )


COMPLETED_SHIPMENTS_SQL = """
SELECT shipment_id, order_id, carrier, CAST(on_time AS INTEGER) AS on_time_flag,
       CAST(CASE WHEN delay_days IS NULL OR isnan(delay_days) THEN 0 ELSE delay_days END AS INTEGER)
           AS delay_days,
       shipment_cost::DOUBLE AS shipment_cost
FROM shipment_records WHERE on_time IS NOT NULL
"""


def dedupe_orders_by_key(t: Tables) -> DataFrame:
    """The first landed version of each order."""
    return first_version(t.orders, "order_id", "loaded_at")


DEDUPE_ORDERS_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn FROM order_records)
WHERE rn = 1
"""


def extract_monthly_revenue(t: Tables) -> DataFrame:
    d = delivered(t.orders).filter(F.col("order_date").isNotNull()) \
        .withColumn("m", month_start("order_date"))
    g = d.groupBy("m").agg(
        F.count("order_id").alias("orders"), _zero_sum("revenue").alias("rev"),
        _zero_sum("cogs").alias("cogs_sum"),
        _zero_sum(F.col("revenue") - F.col("cogs")).alias("profit"))
    return g.select(
        F.date_format("m", "yyyy-MM-dd").alias("month"),
        F.year("m").alias("year"), F.month("m").alias("month_num"),
        month_label("m").alias("month_label"), "orders",
        F.col("rev").cast("double").alias("revenue"),
        F.col("cogs_sum").cast("double").alias("cogs"),
        F.col("profit").cast("double").alias("gross_profit"),
        margin("profit", "rev").alias("margin_pct"),
    ).orderBy("month")


EXTRACT_MONTHLY_REVENUE_SQL = """
SELECT strftime(date_trunc('month', order_date), '%Y-%m-%d') AS month,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num,
       strftime(date_trunc('month', order_date), '%b %Y') AS month_label,
       count(order_id) AS orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(cogs), 0)::DOUBLE AS cogs, coalesce(sum(revenue - cogs), 0)::DOUBLE AS gross_profit,
       round(100 * coalesce(sum(revenue - cogs), 0) / nullif(coalesce(sum(revenue), 0), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered' AND order_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def extract_product_performance(t: Tables) -> DataFrame:
    keys = ["product_id", "product_name", "category", "sub_category"]
    d = delivered(t.orders).dropna(subset=keys)
    row_pct = F.round(F.col("discount") * F.lit(100), 2)
    g = d.groupBy(*keys).agg(
        F.count("order_id").alias("orders"), _zero_sum("quantity").alias("units_sold"),
        _zero_sum("revenue").alias("rev"),
        _zero_sum(F.col("revenue") - F.col("cogs")).alias("profit"),
        F.sum(row_pct).alias("disc_sum"), F.count(row_pct).alias("disc_n"))
    return g.select(
        *keys, "orders", F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("rev").cast("double").alias("revenue"),
        F.col("profit").cast("double").alias("gross_profit"),
        ratio("disc_sum", "disc_n", 2).alias("avg_discount_pct"),
        margin("profit", "rev").alias("margin_pct"),
    )


EXTRACT_PRODUCT_PERFORMANCE_SQL = """
SELECT product_id, product_name, category, sub_category, count(order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(revenue - cogs), 0)::DOUBLE AS gross_profit,
       ((2 * sum(round(discount * 100, 2) * 100)::HUGEINT + count(discount))
          // nullif(2 * count(discount), 0)) / 100.0 AS avg_discount_pct,
       round(100 * coalesce(sum(revenue - cogs), 0) / nullif(coalesce(sum(revenue), 0), 0), 2) AS margin_pct
FROM order_records
WHERE status = 'Delivered' AND product_id IS NOT NULL AND product_name IS NOT NULL
  AND category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def extract_supplier_scorecard(t: Tables) -> DataFrame:
    # Shipment copies collapse into one weighted row before the join.
    ships = completed_shipments(t).groupBy("order_id", "on_time_flag", "delay_days",
                                           "shipment_cost").agg(F.count(F.lit(1)).alias(PAIR_WEIGHT))
    firsts = dedupe_orders_by_key(t).select("order_id", "supplier_id", "supplier_name",
                                             "supplier_country", "revenue")
    roster = (t.suppliers.select(
        "supplier_id", F.col("lead_time_days").alias("contracted_lead_days"), "reliability_score",
        F.col("category").alias("supplier_category")))
    j = ships.join(firsts, "order_id", "left").join(roster, "supplier_id", "left")
    keys = ["supplier_id", "supplier_name", "supplier_country", "contracted_lead_days",
            "reliability_score", "supplier_category"]
    g = j.dropna(subset=keys).groupBy(*keys).agg(
        pairs_count().alias("total_shipments"),
        F.coalesce(pairs_sum(F.col("on_time_flag")), F.lit(0)).alias("on_time_count"),
        pairs_sum(F.col("delay_days")).alias("delay_sum"),
        pairs_nonnull(F.col("delay_days")).alias("delay_n"),
        F.coalesce(pairs_sum(exact("shipment_cost", 2)), F.lit(0)).alias("cost"),
        F.coalesce(pairs_sum(F.col("revenue")), F.lit(0)).alias("rev"))
    return g.select(
        *keys, "total_shipments", F.col("on_time_count").cast("bigint").alias("on_time_count"),
        ratio("delay_sum", "delay_n", 2).alias("avg_delay_days"),
        F.col("cost").cast("double").alias("total_shipping_cost"),
        F.col("rev").cast("double").alias("revenue_handled"),
        pct("on_time_count", "total_shipments", 2).alias("on_time_rate_pct"),
    )


EXTRACT_SUPPLIER_SCORECARD_SQL = """
WITH c AS (
  SELECT shipment_id, order_id, CAST(on_time AS INTEGER) AS flag,
         CAST(CASE WHEN delay_days IS NULL OR isnan(delay_days) THEN 0 ELSE delay_days END AS INTEGER) AS d,
         shipment_cost AS cost
  FROM shipment_records WHERE on_time IS NOT NULL),
f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) rn
                                   FROM order_records) WHERE rn = 1),
j AS (SELECT f.supplier_id, f.supplier_name, f.supplier_country, r.lead_time_days AS contracted_lead_days,
             r.reliability_score, r.category AS supplier_category, c.flag, c.d, c.cost, f.revenue
      FROM c LEFT JOIN f ON c.order_id = f.order_id LEFT JOIN supplier_roster r ON f.supplier_id = r.supplier_id)
SELECT supplier_id, supplier_name, supplier_country, contracted_lead_days, reliability_score, supplier_category,
       count(*) AS total_shipments, coalesce(sum(flag), 0)::BIGINT AS on_time_count,
       CAST(sign(CAST(sum((d) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((d) * 100) AS HUGEINT)) + count(d)) // nullif(2 * count(d), 0)) AS DOUBLE) / 100 AS avg_delay_days, coalesce(sum(cost), 0)::DOUBLE AS total_shipping_cost,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue_handled,
       round(100.0 * coalesce(sum(flag), 0) / count(*), 2) AS on_time_rate_pct
FROM j
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL AND supplier_country IS NOT NULL
  AND contracted_lead_days IS NOT NULL AND reliability_score IS NOT NULL AND supplier_category IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
"""


def extract_regional_summary(t: Tables) -> DataFrame:
    d = delivered(t.orders).dropna(subset=["region", "segment"])
    g = d.groupBy("region", "segment").agg(
        F.count_distinct("customer_id").alias("customers"), F.count("order_id").alias("orders"),
        _zero_sum("revenue").alias("rev"), _zero_sum(F.col("revenue") - F.col("cogs")).alias("profit"),
        F.sum("revenue").alias("rev_s"), F.count("revenue").alias("rev_n"))
    return g.select(
        "region", "segment", "customers", "orders",
        F.col("rev").cast("double").alias("revenue"),
        F.col("profit").cast("double").alias("gross_profit"),
        ratio("rev_s", "rev_n", 2).alias("avg_order_value"),
        margin("profit", "rev").alias("margin_pct"),
    )


EXTRACT_REGIONAL_SUMMARY_SQL = """
SELECT region, segment, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(revenue - cogs), 0)::DOUBLE AS gross_profit,
       ((2 * CAST(sum(revenue * 100) AS HUGEINT) + count(revenue)) // nullif(2 * count(revenue), 0)) / 100.0
           AS avg_order_value,
       round(100 * coalesce(sum(revenue - cogs), 0) / nullif(coalesce(sum(revenue), 0), 0), 2) AS margin_pct
FROM order_records WHERE status = 'Delivered' AND region IS NOT NULL AND segment IS NOT NULL
GROUP BY region, segment
"""


def extract_carrier_performance(t: Tables) -> DataFrame:
    c = completed_shipments(t).filter(F.col("carrier").isNotNull())
    g = c.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"), _zero_sum("on_time_flag").alias("on_time_count"),
        F.sum("delay_days").alias("delay_sum"), F.count("delay_days").alias("delay_n"),
        F.sum(exact("shipment_cost", 2)).alias("cost_s"), F.count("shipment_cost").alias("cost_n"))
    return g.select(
        "carrier", "total_shipments", F.col("on_time_count").cast("bigint").alias("on_time_count"),
        ratio("delay_sum", "delay_n", 2).alias("avg_delay_days"),
        ratio("cost_s", "cost_n", 2).alias("avg_shipment_cost"),
        F.coalesce(F.col("cost_s"), F.lit(0)).cast("double").alias("total_shipment_cost"),
        pct("on_time_count", "total_shipments", 2).alias("on_time_pct"),
    )


EXTRACT_CARRIER_PERFORMANCE_SQL = """
SELECT carrier, count(*) AS total_shipments, coalesce(sum(CAST(on_time AS INTEGER)), 0)::BIGINT AS on_time_count,
       CAST(sign(CAST(sum((CASE WHEN delay_days IS NULL OR isnan(delay_days) THEN 0 ELSE delay_days END) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((CASE WHEN delay_days IS NULL OR isnan(delay_days) THEN 0 ELSE delay_days END) * 100) AS HUGEINT)) + count(CASE WHEN delay_days IS NULL OR isnan(delay_days) THEN 0 ELSE delay_days END)) // nullif(2 * count(CASE WHEN delay_days IS NULL OR isnan(delay_days) THEN 0 ELSE delay_days END), 0)) AS DOUBLE) / 100
           AS avg_delay_days,
       CAST(sign(CAST(sum((shipment_cost) * 100) AS HUGEINT)) * ((2 * abs(CAST(sum((shipment_cost) * 100) AS HUGEINT)) + count(shipment_cost)) // nullif(2 * count(shipment_cost), 0)) AS DOUBLE) / 100::DOUBLE AS avg_shipment_cost,
       coalesce(sum(shipment_cost), 0)::DOUBLE AS total_shipment_cost,
       round(100.0 * coalesce(sum(CAST(on_time AS INTEGER)), 0) / count(*), 2) AS on_time_pct
FROM shipment_records WHERE on_time IS NOT NULL AND carrier IS NOT NULL GROUP BY carrier
"""

EXTRACTS = {
    "extract_monthly_revenue": extract_monthly_revenue,
    "extract_product_performance": extract_product_performance,
    "extract_supplier_scorecard": extract_supplier_scorecard,
    "extract_regional_summary": extract_regional_summary,
    "extract_carrier_performance": extract_carrier_performance,
}
