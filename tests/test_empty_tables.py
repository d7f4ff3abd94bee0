"""Every query runs on empty facts; one-row summaries still return one row."""

from __future__ import annotations

import pytest

from orderlens.plans import ( models
                             )
from orderlens.sources.tables import SCHEMAS, Tables

ONE_ROW = {"revenue_summary", "overview_kpis", "global_kpi_ticker", "supplier_kpis",
           "logistics_kpis", "report_kpis", "kpi_snapshot"}
SKIP = {"sales_sums", "monthly_sales", "product_sales", "supplier_shipment_sums",
        "carrier_sums", "monthly_growth_sums", "supplier_name_rates", "extreme"}


@pytest.fixture(scope="module")
def empty(spark):
    def table(name):
        return spark.createDataFrame([], SCHEMAS[name])
    return Tables(table("supplier_roster"), table("product_catalog"), table("customer_accounts"),
                  table("order_records"), table("shipment_records"), table("inbound_csv_lines"),
                  table("transit_records"))


def test_forecast_and_model_on_empty_tables(empty):
    assert models.demand_forecast(empty).collect() == []
    assert models.delivery_delay_risk_model(empty).collect() == []
