"""Materialising every dashboard dataset in one run.

Many dashboard datasets are built on the same three small aggregates
(product performance, the supplier scorecard and carrier performance).  These
are computed once and cached; Spark recognises the identical sub-plans inside
each dataset and reads the cached rows instead of rescanning the facts.  Each
dataset is written as Parquet to its own folder (replacing earlier output)
and counted from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.plans import dashboard, views
from orderlens.sources.tables import Tables

DATASETS = {
    "global_kpi_ticker": dashboard.global_kpi_ticker,
    "overview_kpis": dashboard.overview_kpis,
    "category_cost_breakdown": dashboard.category_cost_breakdown,
    "order_funnel": dashboard.order_funnel,
    "monthly_series": dashboard.monthly_series,
    "daily_order_volume": dashboard.daily_order_volume,
    "calendar_heatmap": dashboard.calendar_heatmap,
    "product_explorer": dashboard.product_explorer,
    "category_options": dashboard.category_options,
    "category_treemap": dashboard.category_treemap,
    "supplier_risk": dashboard.supplier_risk,
    "supplier_kpis": dashboard.supplier_kpis,
    "supplier_category_flow": dashboard.supplier_category_flow,
    "flow_graph_index": dashboard.flow_graph_index,
    "carrier_bands": dashboard.carrier_bands,
    "region_delivery_profile": dashboard.region_delivery_profile,
    "logistics_kpis": dashboard.logistics_kpis,
    "carrier_alerts": dashboard.carrier_alerts,
}


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    # Parquet answers the count from file footers.
    return df.sparkSession.read.parquet(path).count()


def dashboard_dataset_refresh(t: Tables, out_root: str) -> DataFrame:
    """Write every dashboard dataset under ``out_root``; one row per dataset with its row count."""
    spark = t.orders.sparkSession
    shared = [views.product_performance(t), views.supplier_scorecard_view(t),
              views.carrier_performance_view(t), views.monthly_revenue(t)]
    for base in shared:
        base.persist()
    try:
        written = [(name, _write(build(t), f"{out_root.rstrip('/')}/{name}"))
                   for name, build in DATASETS.items()]
    finally:
        for base in shared:
            base.unpersist()
    # One row per dataset.
    return spark.createDataFrame(written, "dataset_name string, rows_written bigint")
