"""One order re-sent many times must not change results or land in one task.

The test writes a copy of the odd-rows tables where a single delivered order
(and its shipment) is repeated thousands of times, then compares the pair
based queries with SQL over the same files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import compare_with_sql
from landed import data_root, duck_for
from orderlens.plans import analysis, dashboard, extracts, report, views
from orderlens.session import scratch_path
from orderlens.sources.tables import read_tables

COPIES = 20_000


@pytest.fixture(scope="module")
def hot(spark):
    src = read_tables(spark, os.path.join(data_root(), "odd"))
    folder = scratch_path(spark, "hot-copies")
    one = src.orders.filter("status = 'Delivered'").orderBy("order_id", "loaded_at").limit(1)
    copies = one.crossJoin(spark.range(COPIES).select(F.col("id").alias("_c"))).drop("_c")
    src.orders.unionByName(copies).write.parquet(f"{folder}/order_records.parquet")
    ship = src.shipments.join(one.select("order_id"), "order_id", "left_semi").limit(1)
    src.shipments.unionByName(ship.crossJoin(spark.range(50)).drop("id")) \
        .write.parquet(f"{folder}/shipment_records.parquet")
    for name, df in [("supplier_roster", src.suppliers), ("product_catalog", src.products),
                     ("customer_accounts", src.customers)]:
        df.write.parquet(f"{folder}/{name}.parquet")
    return read_tables(spark, folder), duck_for(folder)


@pytest.mark.parametrize("build,sql", [
    (views.carrier_performance_view, views.CARRIER_PERFORMANCE_VIEW_SQL),
    (views.supplier_scorecard_view, views.SUPPLIER_SCORECARD_VIEW_SQL),
    (analysis.supplier_delay_distribution, analysis.SUPPLIER_DELAY_DISTRIBUTION_SQL),
    (analysis.region_fulfillment_days, analysis.REGION_FULFILLMENT_DAYS_SQL),
    (report.report_worst_suppliers, report.REPORT_WORST_SUPPLIERS_SQL),
    (dashboard.region_delivery_profile, dashboard.REGION_DELIVERY_PROFILE_SQL),
    (extracts.extract_supplier_scorecard, extracts.EXTRACT_SUPPLIER_SCORECARD_SQL),
], ids=["carrier", "supplier", "delay_histogram", "region_days", "worst_suppliers",
        "region_profile", "supplier_extract"])
def test_hot_order_copies(hot, build, sql):
    tables, con = hot
    compare_with_sql(build(tables), con, sql)


def test_copies_collapse_before_the_join(hot):
    import contextlib
    import io
    tables, _ = hot
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        views.carrier_performance_view(tables).explain()
    text = buf.getvalue()
    # Each side is aggregated per order before it is shuffled for the join.
    assert text.count("HashAggregate(keys=[order_id") >= 2


def test_running_total_spreads_copies(hot):
    """The copies share a date and an order id; they may run in any order, so
    each day's closing total is compared, and the slices stay balanced."""
    tables, con = hot
    ran = analysis.running_revenue_ytd(tables, slices=16)
    closes = ran.groupBy("year", "order_date").agg(F.max("running_total_ytd").alias("close"))
    compare_with_sql(closes, con,
                     "SELECT CAST(year(order_date) AS INTEGER) AS year, order_date, "
                     "round(sum(sum(revenue)) OVER (PARTITION BY year(order_date) "
                     "ORDER BY order_date), 2)::DOUBLE AS close FROM order_records "
                     "WHERE status = 'Delivered' GROUP BY 1, 2")
    sizes = [r[0] for r in ran.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert max(sizes) < COPIES
