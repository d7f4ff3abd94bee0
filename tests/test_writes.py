"""Jobs that write: the current-orders merge, the warehouse load and the CSV
extracts.  Each run writes into a fresh folder under the checkpoint folder."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landed import data_root
from orderlens.operators.versions import latest_version
from orderlens.plans import extracts
from orderlens.session import scratch_path
from orderlens.sources import extract_sink, orders_current, warehouse
from orderlens.sources.tables import read_tables


def _rows(df):
    import math
    return Counter(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.collect())


@pytest.fixture(scope="module")
def odd_tables(spark):
    return read_tables(spark, os.path.join(data_root(), "odd"))


def test_merge_equals_latest_version(spark, odd_tables):
    merged = orders_current.order_upsert_merge(odd_tables)
    expected = latest_version(odd_tables.orders)
    assert _rows(merged) == _rows(expected.select(*merged.columns))
    assert merged.select("order_id").distinct().count() == merged.count()


def test_merge_is_order_free_and_idempotent(spark, odd_tables):
    """Batches by landing quarter, applied newest first and one of them twice."""
    orders = odd_tables.orders.withColumn("_q", F.date_format(F.date_trunc("quarter", "loaded_at"),
                                                              "yyyy-MM"))
    quarters = sorted(r[0] for r in orders.select("_q").distinct().collect())
    path = scratch_path(spark, "merge-test")
    plan = list(reversed(quarters)) + [quarters[len(quarters) // 2]]
    for q in plan:
        orders_current.upsert_orders(spark, orders.filter(F.col("_q") == q).drop("_q"), path)
    got = orders_current.current_orders(spark, path)
    want = latest_version(odd_tables.orders)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_merge_handles_a_version_with_a_new_order_date(spark):
    # Made-up order rows: the correction moves the order to another month.
    from decimal import Decimal
    import datetime as dt
    from orderlens.sources.tables import ORDER_RECORDS
    base = ["O1", dt.date(2024, 1, 30), None, "Processing"] + [None] * 12 + \
        [1, Decimal("1.00"), Decimal("2.00"), Decimal("0.0000"), Decimal("2.00"), Decimal("1.00")]
    first = tuple(base + [dt.datetime(2024, 1, 30, 8)])
    later = list(base)
    later[1], later[3] = dt.date(2024, 2, 2), "Delivered"
    later = tuple(later + [dt.datetime(2024, 3, 5, 9)])
    path = scratch_path(spark, "merge-move")
    orders_current.upsert_orders(spark, spark.createDataFrame([first], ORDER_RECORDS), path)
    orders_current.upsert_orders(spark, spark.createDataFrame([later], ORDER_RECORDS), path)
    orders_current.upsert_orders(spark, spark.createDataFrame([first], ORDER_RECORDS), path)
    rows = orders_current.current_orders(spark, path).collect()
    assert len(rows) == 1 and rows[0]["status"] == "Delivered"


def test_full_load_twice_and_missing_source(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    location = scratch_path(spark, "warehouse-test")
    first = {r[0]: (r[1], r[2]) for r in
             warehouse.dataset_full_load(spark, folder, "orderlens_test_load", location).collect()}
    second = {r[0]: (r[1], r[2]) for r in
              warehouse.dataset_full_load(spark, folder, "orderlens_test_load", location).collect()}
    assert first == second
    src = read_tables(spark, folder)
    assert first["orders"] == (src.orders.count(), "loaded")
    assert spark.table("orderlens_test_load.orders").count() == src.orders.count()
    assert spark.table("orderlens_test_load.shipments").filter(F.isnan("delay_days")).count() == 0
    assert spark.table("vw_monthly_revenue").count() > 0
    # A folder holding only some sources: the others are reported missing.
    partial = tmp_path / "partial"
    partial.mkdir()
    src.suppliers.write.parquet(str(partial / "supplier_roster.parquet"))
    got = {r[0]: (r[1], r[2]) for r in
           warehouse.dataset_full_load(spark, str(partial), "orderlens_test_partial",
                                       scratch_path(spark, "warehouse-partial")).collect()}
    assert got["suppliers"] == (src.suppliers.count(), "loaded")
    assert got["orders"] == (0, "missing") and got["shipments"] == (0, "missing")


def test_extract_csv_read_back(spark):
    folder = os.path.join(data_root(), "odd")
    t = read_tables(spark, folder)
    root = scratch_path(spark, "extracts-test")
    written = {r[0]: r[1] for r in extract_sink.bi_extract_refresh(t, root).collect()}
    for name, build in extracts.EXTRACTS.items():
        want = build(t)
        back = extract_sink.read_csv_extract(spark, f"{root}/{name}", want)
        assert written[name] == want.count()
        assert _rows(back) == _rows(want), name


def test_dashboard_refresh_round_trip(spark):
    from orderlens.sources import dashboard_store
    t = read_tables(spark, os.path.join(data_root(), "odd"))
    root = scratch_path(spark, "dashboard-test")
    written = {r[0]: r[1] for r in dashboard_store.dashboard_dataset_refresh(t, root).collect()}
    assert set(written) == set(dashboard_store.DATASETS)
    for name, build in dashboard_store.DATASETS.items():
        back = spark.read.parquet(f"{root}/{name}")
        want = build(t)
        assert written[name] == want.count()
        assert _rows(back.select(*want.columns)) == _rows(want), name


def test_merge_that_dies_before_its_last_step_loses_nothing(spark, odd_tables, monkeypatch):
    from orderlens.operators import switched_table
    half = F.crc32("order_id") % 2 == 0
    path = scratch_path(spark, "merge-crash")
    orders_current.upsert_orders(spark, odd_tables.orders.filter(half), path)
    before = _rows(orders_current.current_orders(spark, path))

    def die(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(switched_table, "switch", die)
        with pytest.raises(OSError):
            orders_current.upsert_orders(spark, odd_tables.orders, path)
    assert _rows(orders_current.current_orders(spark, path)) == before
    orders_current.upsert_orders(spark, odd_tables.orders, path)
    assert _rows(orders_current.current_orders(spark, path)) == _rows(latest_version(odd_tables.orders))


def test_small_batches_do_not_rewrite_the_whole_table(spark, odd_tables):
    """Eight batches of about one size: each row is written a few times, not once a batch."""
    from orderlens.operators import switched_table
    path = scratch_path(spark, "merge-small-batches")
    orders = odd_tables.orders
    for k in range(8):
        orders_current.upsert_orders(spark, orders.filter(F.pmod(F.crc32("order_id"), F.lit(8)) == k), path)
    want = latest_version(orders)
    assert _rows(orders_current.current_orders(spark, path)) == _rows(want)
    written = spark.read.parquet(f"{path}/rows").count()
    assert written < 4 * want.count()
    assert len(switched_table.newest_version(spark, path)[1]) <= 4
