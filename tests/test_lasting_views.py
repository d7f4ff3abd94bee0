"""The catalog views give the rows of the functions they stand for, in any session."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from compare import rows_of
from landed import data_root
from orderlens import jobs
from orderlens.plans import views
from orderlens.session import scratch_path
from orderlens.sources import lasting_views, warehouse

BUILDS = {
    "vw_monthly_revenue": views.monthly_revenue, "vw_product_performance": views.product_performance,
    "vw_supplier_scorecard": views.supplier_scorecard_view, "vw_regional_summary": views.regional_summary,
    "vw_carrier_performance": views.carrier_performance_view, "vw_order_fulfillment": views.order_fulfillment,
    "vw_mom_growth": views.mom_growth,
}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_views_match_and_outlast_the_session(spark, size):
    folder = os.path.join(data_root(), size)
    database = "lasting_" + size.replace(".", "_")
    warehouse.dataset_full_load(spark, folder, database, scratch_path(spark, "lasting"))
    counts = {r.view_name: r.row_count for r in lasting_views.publish_views(spark, database).collect()}
    later, tables = spark.newSession(), jobs.tables(spark, folder)
    assert set(counts) == set(BUILDS)
    for name, build in BUILDS.items():
        want, got = build(tables), later.table(name)
        assert got.dtypes == want.dtypes, name
        got = sorted(map(repr, rows_of([tuple(r) for r in got.collect()])))
        assert got == sorted(map(repr, rows_of([tuple(r) for r in want.collect()]))), name
        assert counts[name] == len(got), name


def test_views_match_for_very_large_totals(spark):
    """Totals above 1e17, from amounts near the greatest that a row can hold."""
    tables = jobs.tables(spark, os.path.join(data_root(), "odd"))
    folder = scratch_path(spark, "large-amounts")
    large = tables.orders.withColumns({
        c: (F.col(c) * 10 + F.lit(plus).cast("decimal(18,2)")).cast("decimal(18,2)")
        for c, plus in (("revenue", "8999999999999000.37"), ("cogs", "4111111111111000.11"))})
    costs = tables.shipments.withColumn("shipment_cost", (F.col("shipment_cost") + F.lit(7 * 10**14)).cast("decimal(18,2)"))
    for name, rows in (("supplier_roster", tables.suppliers), ("product_catalog", tables.products),
                       ("customer_accounts", tables.customers), ("order_records", large), ("shipment_records", costs)):
        rows.write.parquet(f"{folder}/{name}.parquet")
    warehouse.dataset_full_load(spark, folder, "large_amounts", scratch_path(spark, "lasting"))
    lasting_views.publish_views(spark, "large_amounts")
    tables = jobs.tables(spark, folder)
    assert max(r.revenue for r in spark.table("vw_monthly_revenue").collect()) > 1e17
    for name, build in BUILDS.items():
        got, want = (sorted(map(repr, rows_of([tuple(r) for r in df.collect()]))) for df in (spark.table(name), build(tables)))
        assert got == want, name
