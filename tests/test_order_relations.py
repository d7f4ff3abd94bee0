"""Bucketed storage, month summaries, earlier prices of hot products, and punctuality shifts."""

from __future__ import annotations

import dataclasses
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from orderlens.plans import as_of, deliveries
from orderlens.session import scratch_path
from orderlens.sources.bucketed import bucketed_fact_load
from orderlens.sources.tables import SHIPMENT_RECORDS, read_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_in_place(spark, odd):
    t = read_tables(spark, odd)
    t = dataclasses.replace(t, orders=t.orders.unionByName(t.orders.limit(3).withColumn("order_id", F.lit(None).cast("string"))))
    for _ in range(2):
        found = {r.table_name: r for r in bucketed_fact_load(t, scratch_path(spark, "by-order"), buckets=4).collect()}
        assert found["orders_by_order"].rows_stored == t.orders.count()
        assert found["orders_by_order"].order_ids == t.orders.select("order_id").distinct().dropna().count()
    later = spark.newSession()
    later.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders, shipments = later.table("orders_by_order"), later.table("shipments_by_order")
    joined = orders.join(shipments, "order_id")
    assert "SortMergeJoin" in plan_of(joined) and "Exchange" not in plan_of(joined)
    assert joined.count() == t.orders.join(t.shipments, "order_id").count()
    assert orders.schema == t.orders.schema and orders.exceptAll(later.createDataFrame(t.orders.collect(), t.orders.schema)).isEmpty()


def test_a_hot_product_is_spread_over_tasks(spark, sf001):
    t = read_tables(spark, sf001)
    hot = t.orders.withColumn("product_id", F.lit("P000001"))
    found = as_of.price_change_before_order(dataclasses.replace(t, orders=hot))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = found.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 0.4 * sum(r["count"] for r in tasks)


def shipments(spark, rates: dict[str, list[float]], per_week: int = 40):
    """Made-up shipments with the given on-time rate in each week, and each row twice."""
    rows = []
    for carrier, weeks in rates.items():
        for week, rate in enumerate(weeks):
            for i in range(per_week):
                day = date(2024, 1, 1) + timedelta(weeks=week, days=i % 7)
                rows.append((f"{carrier}{week}-{i}", "o", carrier, day, day, day, i < rate * per_week, 0.0, None,
                             datetime(2024, 12, 1)))
    return spark.createDataFrame(rows + rows, SHIPMENT_RECORDS)


def test_planted_shifts_are_found(spark, sf001):
    rates = {"steady": [0.8, 0.85, 0.8, 0.75] * 5, "worse": [0.9] * 8 + [0.5] * 6, "twice": [0.5] * 6 + [0.95] * 6 + [0.3] * 6}
    t = dataclasses.replace(read_tables(spark, sf001), shipments=shipments(spark, rates))
    found = {}
    for r in deliveries.carrier_punctuality_shifts(t).orderBy("carrier", "from_week").collect():
        weeks = [(d - date(2024, 1, 1)).days // 7 for d in (r.from_week, r.to_week)]
        found.setdefault(r.carrier, []).append((*weeks, r.shipments, r.on_time_pct))
    assert found == {"steady": [(0, 19, 800, 80.0)], "worse": [(0, 7, 320, 90.0), (8, 13, 240, 50.0)],
                     "twice": [(0, 5, 240, 50.0), (6, 11, 240, 95.0), (12, 17, 240, 30.0)]}


def test_split_score_is_the_two_sample_z(spark):
    n, a, m, b = 50, 40, 70, 35
    p = (a + b) / (n + m)
    z = abs(a / n - b / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m))
    assert math.sqrt(deliveries.split_score((n, a), (m, b), 30)) == pytest.approx(z)
    assert deliveries.split_score((29, 1), (70, 35), 30) == deliveries.split_score((30, 30), (70, 70), 30) == 0


def test_survival_by_hand(spark, sf001):
    """Five shipments: delivered after 1, 3 and 3 days, and two still under way after 2 and 5."""
    sent = [date(2024, 5, d) for d in (1, 1, 1, 4, 1)]
    arrived = [date(2024, 5, 2), date(2024, 5, 4), date(2024, 5, 4), None, None]
    rows = [(f"S{i}", f"none{i}", "X", s, None, a, None, None, None, datetime(2024, 5, 6, 1)) for i, (s, a) in enumerate(zip(sent, arrived))]
    t = dataclasses.replace(read_tables(spark, sf001), shipments=spark.createDataFrame(rows + rows[:2], SHIPMENT_RECORDS))
    found = [tuple(r) for r in deliveries.delivery_time_survival(t).orderBy("days").collect()]
    assert found == [("X", 1, 5, 1, pytest.approx(0.8)), ("X", 3, 3, 2, pytest.approx(0.8 / 3))]
