"""The nested KPI snapshot holds exactly the report datasets, in their order."""

from __future__ import annotations

import json
import os

import pytest

from compare import rows_of
from landed import data_root, duck_for
from orderlens.plans import report
from orderlens.sources.tables import read_tables


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_snapshot_matches_report_sql(spark, size):
    folder = os.path.join(data_root(), size)
    con = duck_for(folder)
    row = report.kpi_snapshot(read_tables(spark, folder)).collect()[0]

    def ordered(sql, order):
        return rows_of(con.sql(f"SELECT * FROM ({sql}) ORDER BY {order}").fetchall())

    assert rows_of([tuple(row.kpis)]) == rows_of(con.sql(report.REPORT_KPIS_SQL).fetchall())
    assert rows_of([tuple(x) for x in row.top_products]) == ordered(
        report.REPORT_TOP_PRODUCTS_SQL, "revenue DESC NULLS LAST, product_name NULLS LAST")
    assert rows_of([tuple(x) for x in row.top_regions]) == ordered(
        report.REPORT_REGIONS_SQL, "revenue DESC NULLS LAST, region NULLS LAST")
    assert rows_of([tuple(x) for x in row.suppliers]) == ordered(
        report.REPORT_WORST_SUPPLIERS_SQL, "on_time_pct NULLS LAST, supplier_name NULLS LAST")
    assert rows_of([tuple(x) for x in row.carriers]) == ordered(
        report.REPORT_CARRIERS_SQL, "on_time_pct DESC NULLS LAST, carrier NULLS LAST")
    assert rows_of([tuple(x) for x in row.mom_trend]) == ordered(
        report.REPORT_RECENT_GROWTH_SQL, "month DESC")
    doc = json.loads(row.snapshot_json)
    assert len(doc["top_regions"]) == len(row.top_regions)
    assert all("region" in r for r in doc["top_regions"])
    assert doc["kpis"]["gross_revenue"] == row.kpis.gross_revenue
