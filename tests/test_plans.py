"""Physical plan properties that matter at scale: no Python in the plans,
filters and column pruning reach the Parquet scan, and no window runs over
unaggregated fact rows in a single partition."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from landed import data_root
from orderlens import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PURE_JOBS = [name for name in dir(jobs)
             if callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "")
             == "orderlens.jobs" and name not in {
                 "on_tables", "tables", "csv_shipment_ingest", "order_upsert_merge",
                 "dataset_full_load", "bi_extract_refresh", "dashboard_dataset_refresh",
                 "delivery_delay_risk_model", "Job"}]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plan(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_status_filter_and_pruning_reach_the_scan(spark, folder):
    text = plan_text(jobs.revenue_summary(spark, folder))
    assert "EqualTo(status,Delivered)" in text
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("customer_name" not in s and "city" not in s for s in schema)


def test_year_filter_reaches_the_scan(spark, folder):
    text = plan_text(jobs.calendar_heatmap(spark, folder))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in text


def test_running_total_has_no_single_partition_window(spark, folder):
    text = plan_text(jobs.running_revenue_ytd(spark, folder))
    assert "SinglePartition" not in text
    assert "hashpartitioning(_slice" in text


def test_results_do_not_depend_on_partitioning(spark, folder):
    from orderlens.plans import views
    from orderlens.sources.tables import read_tables
    t = read_tables(spark, folder)
    shuffled = t.__class__(t.suppliers, t.products, t.customers, t.orders.repartition(7, "region"),
                           t.shipments.repartition(3))
    a = sorted(views.supplier_scorecard_view(t).collect())
    b = sorted(views.supplier_scorecard_view(shuffled).collect())
    assert a == b
