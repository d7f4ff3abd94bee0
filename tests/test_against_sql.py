"""Each query with a SQL statement of the same result is compared with it,
run by DuckDB over the same Parquet tables, on the smallest size, the
odd-rows copy (nulls, repeats, dirty values) and the 0.01 size."""

from __future__ import annotations

import pytest

from compare import compare_with_sql
from landed import duck_for
from orderlens.plans import (analysis
                             )
from orderlens.sources.tables import read_tables

SIZES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module")
def landed(spark):
    import os

    from landed import data_root
    cache = {}

    def get(size):
        if size not in cache:
            folder = os.path.join(data_root(), size)
            cache[size] = (read_tables(spark, folder, with_transit=True), duck_for(folder))
        return cache[size]
    return get


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_running_ytd_matches_sql(landed, size):
    """Rows of a year are ordered by date then order id; on these sizes the order is total."""
    tables, con = landed(size)
    compare_with_sql(analysis.running_revenue_ytd(tables), con, analysis.RUNNING_REVENUE_YTD_SQL)


def test_running_ytd_with_ties(landed):
    """With repeated rows, ties are interchangeable: compare each day's closing total."""
    from pyspark.sql import functions as F
    tables, con = landed("odd")
    got = analysis.running_revenue_ytd(tables).groupBy("year", "order_date") \
        .agg(F.max("running_total_ytd").alias("close"))
    sql = ("SELECT CAST(year(order_date) AS INTEGER) AS year, order_date, "
           "round(sum(sum(revenue)) OVER (PARTITION BY year(order_date) ORDER BY order_date), 2)"
           "::DOUBLE AS close FROM order_records WHERE status = 'Delivered' GROUP BY 1, 2")
    compare_with_sql(got, con, sql)


def test_running_ytd_with_many_slices(landed):
    """The slice count changes the plan, never the result."""
    tables, con = landed("sf0.01")
    compare_with_sql(analysis.running_revenue_ytd(tables, slices=37), con,
                     analysis.RUNNING_REVENUE_YTD_SQL)
