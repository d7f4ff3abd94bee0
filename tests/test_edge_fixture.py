"""Eight hand-made orders with answers worked out by hand.

The rows are made up for the test.  Each order ships the day after it is
placed; one delivered order has no shipment, one has zero revenue, two share
a date, two products share a name and one supplier has no products.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans import analysis, dashboard, report, views
from orderlens.sources.tables import (CUSTOMER_ACCOUNTS, ORDER_RECORDS, PRODUCT_CATALOG,
                                      SHIPMENT_RECORDS, SUPPLIER_ROSTER, Tables)

D = Decimal
SUPPLIERS = [("S1", "Alder", "Norway", 5, 0.9, "Metals"), ("S2", "Birch", "Chile", 9, 0.8, "Wood"),
             ("S3", "Cedar", "Peru", 3, 0.95, "Stone")]
PRODUCTS = [("P1", "Bolt", "Hardware", "Fasteners", D("6.00"), D("10.00"), "S1"),
            ("P2", "Drill", "Tools", "Power", D("50.00"), D("100.00"), "S2"),
            ("P3", "Bolt", "Hardware", "Fasteners", D("16.00"), D("20.00"), "S2")]
CUSTOMERS = [("C1", "Arden", "Enterprise", "Europe", "Oslo"),
             ("C2", "Brook", "Enterprise", "Europe", "Bergen"),
             ("C3", "Cove", "SMB", "Latin America", "Lima")]
# order, date, status, customer, product, qty, discount, revenue, cogs,
# carrier, actual delivery, delay, cost
ORDERS = [
    ("O1", "2023-12-15", "Delivered", "C3", "P1", 10, "0", "100", "60", "A", "2023-12-21", 0, "10.00"),
    ("O2", "2024-01-01", "Delivered", "C1", "P2", 2, "0", "200", "100", "A", "2024-01-14", 3, "20.00"),
    ("O3", "2024-01-01", "Delivered", "C2", "P3", 10, "0", "200", "160", "B", "2024-01-11", 0, "30.00"),
    ("O4", "2024-03-05", "Delivered", "C3", "P1", 5, "1", "0", "30", "B", "2024-03-11", 0, "10.01"),
    ("O5", "2024-12-30", "Delivered", "C3", "P2", 1, "0.10", "90", "50", None, None, None, None),
    ("O6", "2024-03-06", "Shipped", "C1", "P1", 7, "0", "70", "42", "A", "2024-03-12", None, "15.00"),
    ("O7", "2024-03-07", "Processing", "C2", "P2", 1, "0", "100", "50", "B", None, None, "25.00"),
    ("O8", "2024-03-08", "Cancelled", "C2", "P3", 1, "0", "20", "16", "A", None, None, "35.00"),
]


def _date(s):
    return dt.date.fromisoformat(s) if s else None


def build(spark, extra_orders=()) -> Tables:
    sup = {s[0]: s for s in SUPPLIERS}
    prod = {p[0]: p for p in PRODUCTS}
    cust = {c[0]: c for c in CUSTOMERS}
    orders, ships = [], []
    for i, (oid, day, status, c, p, qty, disc, rev, cogs, carrier, actual, delay, cost) in \
            enumerate(list(ORDERS) + list(extra_orders)):
        d = _date(day)
        pr, cu = prod[p], cust[c]
        su = sup[pr[6]]
        orders.append((oid, d, d + dt.timedelta(days=1), status, c, cu[1], cu[2], cu[3], cu[4],
                       p, pr[1], pr[2], pr[3], su[0], su[1], su[2], qty, pr[4], pr[5],
                       D(disc).quantize(D("0.0001")), D(rev).quantize(D("0.01")),
                       D(cogs).quantize(D("0.01")), dt.datetime.combine(d, dt.time(9, i))))
        if carrier and i < len(ORDERS):
            lead = su[3]
            est = d + dt.timedelta(days=1 + lead)
            ships.append((f"H{oid}", oid, carrier, d + dt.timedelta(days=1), est, _date(actual),
                          (delay == 0) if delay is not None else None,
                          float(delay) if delay is not None else None, D(cost),
                          dt.datetime.combine(d, dt.time(12))))
    return Tables(
        suppliers=spark.createDataFrame(SUPPLIERS, SUPPLIER_ROSTER),
        products=spark.createDataFrame(PRODUCTS, PRODUCT_CATALOG),
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMER_ACCOUNTS),
        orders=spark.createDataFrame(orders, ORDER_RECORDS),
        shipments=spark.createDataFrame(ships, SHIPMENT_RECORDS))


@pytest.fixture(scope="module")
def t(spark):
    return build(spark)


def test_revenue_summary_counts_delivered_only(t):
    r = analysis.revenue_summary(t).collect()[0]
    assert (r.total_orders, r.gross_revenue, r.total_cogs, r.gross_profit) == (5, 590.0, 400.0, 190.0)
    assert (r.gross_margin_pct, r.avg_order_value) == (32.2, 118.0)


def test_zero_revenue_month_has_no_margin(t):
    march = [r for r in views.monthly_revenue(t).collect() if r.month == dt.date(2024, 3, 1)][0]
    assert march.revenue == 0.0 and march.margin_pct is None and march.month_label == "Mar 2024"


def test_growth_skips_missing_months_and_zero_base(t):
    got = [r.mom_revenue_growth_pct for r in views.mom_growth(t).collect()]
    assert got == [None, 300.0, -100.0, None]


def test_supplier_rates_use_inner_joins(t):
    got = {r.supplier_id: r.on_time_rate_pct for r in views.supplier_scorecard_view(t).collect()}
    assert got == {"S1": 100.0, "S2": 50.0}


def test_carrier_means_round_half_up(t):
    got = {r.carrier: r for r in views.carrier_performance_view(t).collect()}
    assert (got["A"].on_time_pct, got["A"].avg_delay_days) == (50.0, 1.5)
    assert got["B"].avg_shipment_cost == 20.01


def test_fulfillment_is_a_left_join(t):
    rows = {r.order_id: r for r in views.order_fulfillment(t).collect()}
    assert len(rows) == 8
    assert rows["O6"].days_to_deliver == 6
    assert [rows[o].days_to_deliver for o in ("O5", "O7", "O8")] == [None, None, None]


def test_inner_against_left_join_per_region(t):
    inner = {r.region: r.orders for r in analysis.region_fulfillment_days(t).collect()}
    left = {r.region: r.shipments for r in dashboard.region_delivery_profile(t).collect()}
    assert inner["Latin America"] == 2 and left["Latin America"] == 3


def test_running_total_resets_each_year(t):
    got = [r.running_total_ytd for r in
           analysis.running_revenue_ytd(t).orderBy("order_date", "running_total_ytd").collect()]
    assert got == [100.0, 200.0, 400.0, 400.0, 490.0]


def test_equal_totals_share_a_rank(t):
    got = {r.customer_name: r.rank_in_segment for r in analysis.customer_rank_in_segment(t).collect()}
    assert got["Arden"] == 1 and got["Brook"] == 1 and got["Cove"] == 1


def test_velocity_includes_shipped(t):
    p1 = [r for r in analysis.product_velocity(t).collect() if r.product_id == "P1"][0]
    assert (p1.avg_monthly_units, p1.min_month_units, p1.max_month_units, p1.months_active) == \
        (11.0, 10, 12, 2)


def test_iso_week_wraps_into_week_one(t):
    monday = [r for r in dashboard.calendar_heatmap(t, 2024).collect() if r.dow == 0][0]
    assert monday.w1 == 3 and monday.day_name == "Mon"


def test_flow_floor_is_strict(t):
    got = [tuple(r) for r in dashboard.supplier_category_flow(t, min_revenue=200).collect()]
    assert got == [("Birch", "Tools", 290.0)]


def test_report_groups_products_by_name(t):
    got = [tuple(r) for r in report.report_top_products(t).collect()]
    assert got == [("Bolt", 300.0), ("Drill", 290.0)]


def test_repeated_row_counts_again_but_not_as_an_order(spark):
    copy = ORDERS[1]
    t2 = build(spark, extra_orders=[copy])
    r = analysis.revenue_summary(t2).collect()[0]
    assert r.total_orders == 5 and r.gross_revenue == 790.0


def test_tiers_and_bands(t):
    risk = {r.supplier_id: r.risk for r in dashboard.supplier_risk(t).collect()}
    assert risk == {"S1": "LOW", "S2": "HIGH"}
    bands = {r.carrier: r.band for r in dashboard.carrier_bands(t).collect()}
    assert bands == {"A": "low", "B": "high"}
    alerts = {r.carrier: r.severity for r in dashboard.carrier_alerts(t).collect()}
    assert alerts == {"A": "danger"}


def test_flow_graph_numbers_suppliers_then_categories(t):
    got = [tuple(r) for r in dashboard.flow_graph_index(t, min_revenue=0).collect()]
    # Edges by revenue: Birch-Tools 290, Birch-Hardware 200, Alder-Hardware 100.
    assert got == [(0, "Birch", 2, "Tools", 290.0), (0, "Birch", 3, "Hardware", 200.0),
                   (1, "Alder", 3, "Hardware", 100.0)]


def test_snapshot_json_keeps_nulls(t):
    import json
    row = report.kpi_snapshot(t).collect()[0]
    doc = json.loads(row.snapshot_json)
    assert set(doc) == {"kpis", "top_products", "top_regions", "suppliers", "carriers", "mom_trend"}
    assert doc["kpis"]["total_orders"] == 5
    assert doc["mom_trend"][0]["month"] == "2024-12-01"
    assert doc["mom_trend"][0]["mom_revenue_growth_pct"] is None
    assert [p["product_name"] for p in doc["top_products"]] == ["Bolt", "Drill"]
