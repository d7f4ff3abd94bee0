"""How long shipments take, and when carriers became more or less punctual."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import pct
from orderlens.operators.versions import latest_version
from orderlens.sources.tables import Tables


def delivery_time_survival(t: Tables) -> DataFrame:
    """The share of each carrier's shipments still undelivered after each number of days (Kaplan-Meier).

    Shipments still under way count as at risk up to the last landing.  Shipments
    of cancelled orders are left out.  They are counted by carrier and days
    before anything is accumulated.
    """
    cancelled = latest_version(t.orders.select("order_id", "status", "loaded_at")) \
        .filter(F.col("status") == "Cancelled").select("order_id")
    shipments = t.shipments.select("shipment_id", "order_id", "carrier", "ship_date", "actual_delivery") \
        .filter("ship_date IS NOT NULL").dropDuplicates(["shipment_id"]).join(cancelled, "order_id", "left_anti")
    today = t.shipments.agg(F.max("loaded_at").cast("date").alias("today"))
    spans = shipments.crossJoin(today).select(
        "carrier", F.datediff(F.coalesce("actual_delivery", "today"), "ship_date").alias("days"),
        F.col("actual_delivery").isNotNull().alias("arrived")).filter("days >= 0")
    counts = spans.groupBy("carrier", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrived").alias("delivered"))
    by_days = Window.partitionBy("carrier").orderBy("days")
    onward = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counts = counts.withColumn("at_risk", F.sum("n").over(onward))
    staying = 1 - F.col("delivered") / F.col("at_risk")
    return counts.withColumn("undelivered_share", F.product(staying).over(by_days)).filter("delivered > 0") \
        .select("carrier", "days", "at_risk", "delivered", "undelivered_share")


def split_score(left: tuple[int, int], right: tuple[int, int], least: int) -> Fraction:
    """The squared z value of a split into (shipments, on time) before and after it."""
    (n, a), (m, b) = left, right
    if min(n, m) < least or a + b in (0, n + m):
        return Fraction(0)
    share = Fraction(a + b, n + m)
    return (Fraction(a, n) - Fraction(b, m)) ** 2 / (share * (1 - share) * (Fraction(1, n) + Fraction(1, m)))


def steady_runs(counts: list[tuple[int, int]], least: int, z: int) -> Iterator[tuple[int, int]]:
    """Split weeks of (shipments, on time) where the rate changed most, until no split is significant."""
    waiting = [(0, len(counts))]
    while waiting:
        begin, end = waiting.pop()
        total = [sum(c) for c in zip(*counts[begin:end])]
        n = a = 0
        best, at = Fraction(0), begin
        for week in range(begin + 1, end):
            n, a = n + counts[week - 1][0], a + counts[week - 1][1]
            score = split_score((n, a), (total[0] - n, total[1] - a), least)
            if score > best:
                best, at = score, week
        if best and best >= z * z:
            waiting += [(begin, at), (at, end)]
        else:
            yield begin, end


def carrier_punctuality_shifts(t: Tables, least: int = 30, z: int = 4) -> DataFrame:
    """Runs of weeks in which a carrier's on-time rate stayed the same, by repeated splitting.

    Shipments are counted by carrier and week first.  What a task splits is one
    carrier's weeks, however many shipments they had.
    """
    weeks = t.shipments.filter("carrier IS NOT NULL AND ship_date IS NOT NULL AND on_time IS NOT NULL") \
        .select("shipment_id", "carrier", F.trunc("ship_date", "week").alias("week"), "on_time") \
        .dropDuplicates(["shipment_id"]).groupBy("carrier", "week") \
        .agg(F.count(F.lit(1)).alias("shipments"), F.count_if("on_time").alias("on_time"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        counts = [(int(n), int(a)) for n, a in zip(rows["shipments"], rows["on_time"])]
        runs = [(rows.iloc[begin:end]) for begin, end in steady_runs(counts, least, z)]
        return pd.DataFrame({
            "carrier": rows["carrier"].iloc[0], "from_week": [r["week"].iloc[0] for r in runs],
            "to_week": [r["week"].iloc[-1] for r in runs], "shipments": [r["shipments"].sum() for r in runs],
            "on_time": [r["on_time"].sum() for r in runs]})

    runs = weeks.groupBy("carrier").applyInPandas(
        split, "carrier string, from_week date, to_week date, shipments long, on_time long")
    return runs.select("carrier", "from_week", "to_week", "shipments", pct("on_time", "shipments").alias("on_time_pct"))


DELIVERY_TIME_SURVIVAL_SQL = """
WITH c AS (SELECT order_id FROM order_records GROUP BY 1
           HAVING arg_max(struct_pack(s := status), loaded_at).s = 'Cancelled'),
s AS (SELECT DISTINCT shipment_id, carrier, actual_delivery IS NOT NULL AS arrived,
             date_diff('day', ship_date, coalesce(actual_delivery,
                 (SELECT CAST(max(loaded_at) AS DATE) FROM shipment_records))) AS days
      FROM shipment_records WHERE ship_date IS NOT NULL AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM c))),
d AS (SELECT carrier, days, count(*) AS n, count(*) FILTER (WHERE arrived) AS delivered FROM s WHERE days >= 0 GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY carrier ORDER BY days DESC) AS at_risk FROM d)
SELECT carrier, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, delivered,
       list_product(list(1 - delivered / at_risk) OVER (PARTITION BY carrier ORDER BY days)) AS undelivered_share
FROM r QUALIFY delivered > 0
"""
