"""The seven reporting views as catalog views, for BI tools that connect later.

A catalog view is stored as SQL text, so the definitions are SQL over the
loaded tables.  They give the same rows as the functions in ``plans.views``
and always show the tables' present rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _money(total: str) -> str:
    return f"CAST(round({total}, 2) AS DOUBLE)"


def _ratio(part: str, whole: str, places: int = 2) -> str:
    """A quotient rounded half away from zero, exact for totals of up to 28 digits before the point.

    As in ``functions.measures.ratio`` the division is one of whole numbers.
    """
    x, y = (f"CAST(CAST({v} AS DECIMAL(38, 4)) * 10000 AS DECIMAL(38, 0))" for v in (part, whole))
    top, bottom = f"(abs({x}) * {2 * 10 ** places} + abs({y}))", f"nullif(abs({y}) * 2, 0)"
    return (f"sign({x}) * sign({y}) * CAST(({top} - {top} % {bottom}) / {bottom} AS DOUBLE) "
            f"/ {10 ** places}")


SALES = f"""count(DISTINCT o.order_id) AS orders, {_money('sum(o.revenue)')} AS revenue,
    {_money('sum(o.cogs)')} AS cogs, {_money('sum(o.revenue - o.cogs)')} AS gross_profit,
    {_ratio('100 * sum(o.revenue - o.cogs)', 'sum(o.revenue)')} AS margin_pct"""
DELAY = "nanvl(s.delay_days, NULL)"

DEFINITIONS = {
    "vw_monthly_revenue": f"""
        SELECT month, year(month) AS year, month(month) AS month_num, date_format(month, 'MMM yyyy') AS month_label,
            {SALES}
        FROM (SELECT *, CAST(trunc(order_date, 'month') AS DATE) AS month FROM {{db}}.orders) o
        WHERE o.status = 'Delivered' GROUP BY month""",
    "vw_product_performance": f"""
        SELECT o.product_id, o.product_name, o.category, o.sub_category, CAST(p.unit_cost AS DOUBLE) AS unit_cost,
            CAST(p.unit_price AS DOUBLE) AS unit_price, {SALES.replace(' AS orders,', ' AS orders, sum(o.quantity) AS units_sold,')},
            {_ratio('100 * sum(o.discount)', 'count(o.discount)', 1)} AS avg_discount_pct
        FROM {{db}}.orders o JOIN {{db}}.products p ON o.product_id = p.product_id
        WHERE o.status = 'Delivered'
        GROUP BY o.product_id, o.product_name, o.category, o.sub_category, p.unit_cost, p.unit_price""",
    "vw_supplier_scorecard": f"""
        SELECT r.supplier_id, r.supplier_name, r.country AS supplier_country, r.reliability_score,
            r.lead_time_days AS contracted_lead_days, r.category AS supplier_category,
            count(DISTINCT s.shipment_id) AS total_shipments, count_if(s.on_time) AS on_time_count,
            {_ratio('100 * count_if(s.on_time)', 'count(DISTINCT s.shipment_id)')} AS on_time_rate_pct,
            {_ratio(f'sum({DELAY})', f'count({DELAY})')} AS avg_delay_days,
            {_money('sum(s.shipment_cost)')} AS total_shipping_cost, {_money('sum(o.revenue)')} AS revenue_handled
        FROM {{db}}.orders o JOIN {{db}}.shipments s ON o.order_id = s.order_id
            JOIN {{db}}.suppliers r ON o.supplier_id = r.supplier_id
        WHERE o.status = 'Delivered'
        GROUP BY r.supplier_id, r.supplier_name, r.country, r.reliability_score, r.lead_time_days, r.category""",
    "vw_regional_summary": f"""
        SELECT o.region, o.segment, count(DISTINCT o.customer_id) AS customers, {SALES},
            {_ratio('sum(o.revenue)', 'count(o.revenue)')} AS avg_order_value
        FROM {{db}}.orders o WHERE o.status = 'Delivered' GROUP BY o.region, o.segment""",
    "vw_carrier_performance": f"""
        SELECT s.carrier, count(*) AS total_shipments, count_if(s.on_time) AS on_time_shipments,
            {_ratio('100 * count_if(s.on_time)', 'count(*)')} AS on_time_pct,
            {_ratio(f'sum({DELAY})', f'count({DELAY})')} AS avg_delay_days,
            {_ratio('sum(s.shipment_cost)', 'count(s.shipment_cost)')} AS avg_shipment_cost,
            {_money('sum(s.shipment_cost)')} AS total_shipment_cost
        FROM {{db}}.orders o JOIN {{db}}.shipments s ON o.order_id = s.order_id
        WHERE o.status = 'Delivered' GROUP BY s.carrier""",
    "vw_order_fulfillment": f"""
        SELECT o.order_id, o.order_date, o.ship_date, s.actual_delivery, o.status, o.region, o.segment,
            o.product_name, o.category, o.supplier_name, s.carrier, s.on_time, CAST({DELAY} AS INT) AS delay_days,
            CAST(s.shipment_cost AS DOUBLE) AS shipment_cost, o.quantity, CAST(o.revenue AS DOUBLE) AS revenue,
            CAST(o.cogs AS DOUBLE) AS cogs, CAST(o.revenue - o.cogs AS DOUBLE) AS gross_profit,
            datediff(s.actual_delivery, o.order_date) AS days_to_deliver
        FROM {{db}}.orders o LEFT JOIN {{db}}.shipments s ON o.order_id = s.order_id""",
    "vw_mom_growth": f"""
        SELECT month, {_money('revenue')} AS revenue, {_money('profit')} AS gross_profit, orders,
            {_money('prev_revenue')} AS prev_revenue,
            {_ratio('100 * (revenue - prev_revenue)', 'prev_revenue')} AS mom_revenue_growth_pct,
            {_ratio('100 * (orders - prev_orders)', 'prev_orders')} AS mom_orders_growth_pct
        FROM (SELECT *, lag(revenue) OVER (ORDER BY month NULLS LAST) AS prev_revenue,
                  lag(orders) OVER (ORDER BY month NULLS LAST) AS prev_orders
              FROM (SELECT CAST(trunc(order_date, 'month') AS DATE) AS month, sum(revenue) AS revenue,
                        sum(revenue - cogs) AS profit, count(DISTINCT order_id) AS orders
                    FROM {{db}}.orders WHERE status = 'Delivered' GROUP BY 1))""",
}


def publish_views(spark: SparkSession, tables_in: str, views_in: str = "default") -> DataFrame:
    """Create or replace the views in ``views_in`` over the tables of another database.

    Returns each view's name and the number of rows found by querying it.
    """
    for name, text in DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{views_in}`.{name} AS {text.format(db=f'`{tables_in}`')}")
    counts = [spark.table(f"`{views_in}`.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in DEFINITIONS]
    return reduce(DataFrame.unionByName, counts)
