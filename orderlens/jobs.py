"""Runnable jobs: each takes a Spark session and a data folder.

A job reads the landed tables of the folder and returns the lazy result
DataFrame of one dataset; nothing is collected.  This is the entry point for
schedulers and notebooks, e.g. ``jobs.vw_monthly_revenue(spark, "/data/landed")``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (accounts, analysis, as_of, audits, baskets, dashboard, deliveries, extracts,
                             history, models, prepare, report, sketches, views, workbook)
from orderlens.session import scratch_path
from orderlens.sources import (bucketed, carrier_csv, dashboard_store, extract_sink, lasting_views,
                               orders_current, warehouse)
from orderlens.sources.tables import Tables, read_tables

Job = Callable[[SparkSession, str], DataFrame]


def on_tables(build: Callable[..., DataFrame], with_csv: bool = False, with_transit: bool = False,
              **params) -> Job:
    """Turn a function of the landed tables into a job over a data folder."""

    def run(spark: SparkSession, folder: str) -> DataFrame:
        return build(read_tables(spark, folder, with_csv, with_transit), **params)

    run.__name__ = getattr(build, "__name__", "job")
    run.__doc__ = build.__doc__
    return run


def tables(spark: SparkSession, folder: str) -> Tables:
    return read_tables(spark, folder)


# -- jobs over the landed tables ---------------------------------------------

vw_monthly_revenue = on_tables(views.monthly_revenue)
vw_product_performance = on_tables(views.product_performance)
vw_supplier_scorecard = on_tables(views.supplier_scorecard_view)
vw_regional_summary = on_tables(views.regional_summary)
vw_carrier_performance = on_tables(views.carrier_performance_view)
vw_order_fulfillment = on_tables(views.order_fulfillment)
vw_mom_growth = on_tables(views.mom_growth)

revenue_summary = on_tables(analysis.revenue_summary)
monthly_revenue_trend = on_tables(analysis.monthly_revenue_trend)
category_revenue = on_tables(analysis.category_revenue)
top_products = on_tables(analysis.top_products)
top_customers = on_tables(analysis.top_customers)
segment_revenue = on_tables(analysis.segment_revenue)
supplier_scorecard = on_tables(analysis.supplier_scorecard)
supplier_delay_distribution = on_tables(analysis.supplier_delay_distribution)
carrier_performance = on_tables(analysis.carrier_performance)
region_fulfillment_days = on_tables(analysis.region_fulfillment_days)
order_status_breakdown = on_tables(analysis.order_status_breakdown)
region_segment_revenue = on_tables(analysis.region_segment_revenue)
mom_revenue_growth = on_tables(analysis.mom_revenue_growth)
running_revenue_ytd = on_tables(analysis.running_revenue_ytd)
customer_rank_in_segment = on_tables(analysis.customer_rank_in_segment)
rolling_30d_revenue = on_tables(analysis.rolling_30d_revenue)
product_velocity = on_tables(analysis.product_velocity)

global_kpi_ticker = on_tables(dashboard.global_kpi_ticker)
overview_kpis = on_tables(dashboard.overview_kpis)
category_cost_breakdown = on_tables(dashboard.category_cost_breakdown)
order_funnel = on_tables(dashboard.order_funnel)
monthly_series = on_tables(dashboard.monthly_series)
daily_order_volume = on_tables(dashboard.daily_order_volume)
calendar_heatmap = on_tables(dashboard.calendar_heatmap)
product_explorer = on_tables(dashboard.product_explorer)
category_options = on_tables(dashboard.category_options)
category_treemap = on_tables(dashboard.category_treemap)
supplier_risk = on_tables(dashboard.supplier_risk)
supplier_kpis = on_tables(dashboard.supplier_kpis)
supplier_category_flow = on_tables(dashboard.supplier_category_flow)
flow_graph_index = on_tables(dashboard.flow_graph_index)
carrier_bands = on_tables(dashboard.carrier_bands)
region_delivery_profile = on_tables(dashboard.region_delivery_profile)
logistics_kpis = on_tables(dashboard.logistics_kpis)
carrier_alerts = on_tables(dashboard.carrier_alerts)

report_kpis = on_tables(report.report_kpis)
report_top_products = on_tables(report.report_top_products)
report_regions = on_tables(report.report_regions)
report_worst_suppliers = on_tables(report.report_worst_suppliers)
report_carriers = on_tables(report.report_carriers)
report_recent_growth = on_tables(report.report_recent_growth)
kpi_snapshot = on_tables(report.kpi_snapshot)
report_supplier_flags = on_tables(report.report_supplier_flags)
anomaly_alerts = on_tables(report.anomaly_alerts)
report_highlights = on_tables(report.report_highlights)

completed_shipments = on_tables(extracts.completed_shipments)
dedupe_orders_by_key = on_tables(extracts.dedupe_orders_by_key)
extract_monthly_revenue = on_tables(extracts.extract_monthly_revenue)
extract_product_performance = on_tables(extracts.extract_product_performance)
extract_supplier_scorecard = on_tables(extracts.extract_supplier_scorecard)
extract_regional_summary = on_tables(extracts.extract_regional_summary)
extract_carrier_performance = on_tables(extracts.extract_carrier_performance)

calc_mom_growth = on_tables(workbook.calc_mom_growth)
calc_profit_tier = on_tables(workbook.calc_profit_tier)
calc_risk_tier = on_tables(workbook.calc_risk_tier)
calc_carrier_status = on_tables(workbook.calc_carrier_status)
sheet_revenue_trend = on_tables(workbook.sheet_revenue_trend)
sheet_top_products = on_tables(workbook.sheet_top_products)
sheet_supplier_on_time = on_tables(workbook.sheet_supplier_on_time)
sheet_regional_revenue = on_tables(workbook.sheet_regional_revenue)
sheet_carrier_cost_reliability = on_tables(workbook.sheet_carrier_cost_reliability)
sheet_revenue_vs_margin = on_tables(workbook.sheet_revenue_vs_margin)
sheet_margin_by_category = on_tables(workbook.sheet_margin_by_category)

order_derived_columns = on_tables(prepare.order_derived_columns)
denormalize_orders = on_tables(prepare.denormalize_orders)
attribute_drift_audit = on_tables(prepare.attribute_drift_audit)
price_orders = on_tables(prepare.price_orders)
derive_shipment_outcomes = on_tables(prepare.derive_shipment_outcomes, with_transit=True)

revenue_restatement = on_tables(history.revenue_restatement)
customer_retention_cohorts = on_tables(history.customer_retention_cohorts)

price_change_before_order = on_tables(as_of.price_change_before_order)
supplier_record_at_order = on_tables(as_of.supplier_record_at_order)
products_bought_together = on_tables(baskets.products_bought_together)
delivery_time_survival = on_tables(deliveries.delivery_time_survival)
carrier_punctuality_shifts = on_tables(deliveries.carrier_punctuality_shifts)
duplicate_customer_accounts = on_tables(accounts.duplicate_customer_accounts)
customer_value_groups = on_tables(accounts.customer_value_groups)
distinct_customers_any_period = on_tables(sketches.distinct_customers_any_period)

approx_monthly_distinct_customers = on_tables(sketches.approx_monthly_distinct_customers)
approx_delivery_days_quantiles = on_tables(sketches.approx_delivery_days_quantiles)
approx_heavy_products = on_tables(sketches.approx_heavy_products)
delivery_delay_risk_model = on_tables(models.delivery_delay_risk_model)
demand_forecast = on_tables(models.demand_forecast)

constraint_audit = on_tables(audits.constraint_audit)
order_shipment_match_audit = on_tables(audits.order_shipment_match_audit)
late_arrival_summary = on_tables(audits.late_arrival_summary)


# -- jobs that write: their output goes to a fresh folder under the shared
# checkpoint folder, and the job returns what it wrote, read back.

csv_rejected_lines = on_tables(carrier_csv.csv_rejected_lines, with_csv=True)


def csv_shipment_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the carrier CSV lines, write accepted rows and the quarantine, return the rows."""
    base = scratch_path(spark, "carrier-drops")
    t = read_tables(spark, folder, with_csv=True)
    carrier_csv.ingest_carrier_drops(t, f"{base}/shipments", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/shipments")


def order_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed order rows into a fresh current-orders table and read it back."""
    return orders_current.order_upsert_merge(read_tables(spark, folder))


def dataset_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full-refresh load of the five tables into a fresh namespace; the load manifest."""
    location = scratch_path(spark, "warehouse")
    database = "orderlens_" + location.rsplit("-", 1)[-1][:12]
    return warehouse.dataset_full_load(spark, folder, database, location)


def bucketed_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store orders and shipments by order under lasting names; the rows and orders of each."""
    return bucketed.bucketed_fact_load(read_tables(spark, folder), scratch_path(spark, "by-order"))


def publish_reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables, publish the seven reporting views over them, and count each view's rows."""
    location = scratch_path(spark, "warehouse")
    database = "orderlens_" + location.rsplit("-", 1)[-1][:12]
    warehouse.dataset_full_load(spark, folder, database, location)
    return lasting_views.publish_views(spark, database)


def bi_extract_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five BI extracts as headed CSV folders; rows written per extract."""
    return extract_sink.bi_extract_refresh(read_tables(spark, folder),
                                           scratch_path(spark, "bi-extracts"))


def dashboard_dataset_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dashboard dataset; rows written per dataset."""
    return dashboard_store.dashboard_dataset_refresh(read_tables(spark, folder),
                                                     scratch_path(spark, "dashboard"))
