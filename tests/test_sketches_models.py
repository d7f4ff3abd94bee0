"""Approximate answers within their stated bounds, and the delay-risk model
above its quality bound on held-out shipments."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from landed import data_root
from orderlens.plans import models
from orderlens.sources.tables import read_tables


def test_delay_model_beats_the_bound(spark):
    t = read_tables(spark, os.path.join(data_root(), "sf0.1"))
    scores = models.delivery_delay_risk_model(t)
    assert scores.count() == t.shipments.select("shipment_id").distinct().count()
    assert scores.filter("p_late < 0 or p_late > 1 or p_late is null").count() == 0
    holdout = models.shipment_features(t).filter("late is not null") \
        .filter(models._is_holdout()).count()
    assert holdout >= 5000
    assert models.holdout_auc(t, scores) >= 0.60


def test_forecast_covers_every_category(spark):
    t = read_tables(spark, os.path.join(data_root(), "odd"))
    f = models.demand_forecast(t).collect()
    cats = {r[0] for r in t.orders.filter("status = 'Delivered'").select("category").distinct()
            .collect()}
    assert {r.category for r in f} == cats
    assert all(r.months_ahead in (1, 2, 3) for r in f) and len(f) == 3 * len(cats)
    assert all(r.lower_units <= r.forecast_units <= r.upper_units for r in f)


@pytest.mark.parametrize("cutoff", ["2024-04-01", "2024-07-01", "2024-10-01"])
def test_forecast_is_no_worse_than_last_year_mean_on_held_out_months(spark, cutoff):
    """Fit on history before the cutoff; compare with the three months after it."""
    import datetime as dt

    from pyspark.sql import functions as F
    t = read_tables(spark, os.path.join(data_root(), "sf0.1"))
    f = models.demand_forecast(t, history_before=cutoff).collect()
    actual = {(r[0], r[1]): float(r[2] or 0) for r in
              t.orders.filter("status = 'Delivered'").groupBy("category", F.trunc("order_date", "month"))
              .agg(F.sum("quantity")).collect()}
    start = dt.date.fromisoformat(cutoff)
    naive = {}
    for (cat, month), units in actual.items():
        if month is not None and dt.date(start.year - 1, start.month, 1) <= month < start:
            naive[cat] = naive.get(cat, 0.0) + units / 12
    err = sum(abs(r.forecast_units - actual.get((r.category, r.month), 0.0)) for r in f)
    base = sum(abs(naive.get(r.category, 0.0) - actual.get((r.category, r.month), 0.0)) for r in f)
    total = sum(actual.get((r.category, r.month), 0.0) for r in f)
    assert err / total < 0.2
    assert err <= base + 0.05 * len(f)  # forecasts are rounded to one place
