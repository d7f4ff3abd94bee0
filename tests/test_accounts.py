"""Duplicate accounts against all pairs, and customer groups."""

from __future__ import annotations

import dataclasses
import os
import random
import re

import pytest

from landed import data_root, duck_for
from orderlens.plans import accounts
from orderlens.sources.tables import CUSTOMER_ACCOUNTS, read_tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def groups_by_all_pairs(rows: list[tuple]) -> dict:
    """customer_id -> (main, size), comparing every two accounts of a city."""
    root = {r[0]: r[0] for r in rows}

    def find(x: str) -> str:
        while root[x] != x:
            x = root[x]
        return x

    keys = {r[0]: (r[4], re.sub("[^0-9]", "", r[1]), " ".join(r[1].lower().split())) for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            x, y = keys[a[0]], keys[b[0]]
            if x[0] is not None and x[:2] == y[:2] and abs(len(x[2]) - len(y[2])) <= 2 and edits(x[2], y[2]) <= 2:
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    mains = {r[0]: find(r[0]) for r in rows}
    sizes = list(mains.values())
    return {key: (main, sizes.count(main)) for key, main in mains.items()}


def found_groups(t) -> dict:
    rows = accounts.duplicate_customer_accounts(t).collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    return {r.customer_id: (r.main_customer_id, r.group_size) for r in rows}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_landed_accounts(spark, size):
    t = read_tables(spark, os.path.join(data_root(), size))
    assert found_groups(t) == groups_by_all_pairs([tuple(r) for r in t.customers.collect()])


def test_spelling_variants_are_found(spark, sf001):
    """The names are made up: changed, spaced and cased variants, many of them in one city, and very short ones."""
    rng = random.Random(5)
    names = ["", "a", "ab", "xyz", " A  b ", "Łąka 12", "łąka 21"]
    for _ in range(60):
        name = "".join(rng.choices("abc é7", k=rng.randint(3, 14)))
        for _ in range(5):
            at = rng.randrange(len(name) + 1)
            names.append(rng.choice([str.upper, str.title, str])(name).replace(" ", "  "))
            name = name[:at] + rng.choice(["", "x", "b", "7"]) + name[at + rng.randint(0, 1):]
    rows = [(f"C{i:05}", n, None, None, rng.choice(["Lyon", "Lyon", "Pune", None])) for i, n in enumerate(names)]
    rng.shuffle(rows)
    t = dataclasses.replace(read_tables(spark, sf001), customers=spark.createDataFrame(rows, CUSTOMER_ACCOUNTS))
    assert found_groups(t) == groups_by_all_pairs(rows)
    nobody = dataclasses.replace(t, customers=t.customers.limit(0))
    assert found_groups(nobody) == {}


def test_customer_groups_are_alike_and_stay_the_same(spark, sf01):
    t = read_tables(spark, sf01)
    found = accounts.customer_value_groups(t)
    rows = {tuple(r) for r in found.collect()}
    again = dataclasses.replace(t, orders=t.orders.repartition(13))
    assert {tuple(r) for r in accounts.customer_value_groups(again).collect()} == rows
    plain = duck_for(sf01).sql("""
        WITH d AS (SELECT * FROM order_records WHERE status = 'Delivered' AND customer_id IS NOT NULL
                   AND order_date IS NOT NULL)
        SELECT customer_id, CAST((SELECT max(order_date) FROM d) - max(order_date) AS INTEGER),
               count(DISTINCT order_id), coalesce(sum(revenue), 0)::DOUBLE FROM d GROUP BY 1""").fetchall()
    assert {r[:4] for r in rows} == set(plain)
    frame = found.toPandas()
    import numpy as np
    logs = np.log1p(frame[["recency_days", "orders", "revenue"]].clip(lower=0).astype(float))
    scaled = (logs - logs.mean()) / logs.std(ddof=0)
    inside = sum(((g - g.mean()) ** 2).to_numpy().sum() for _, g in scaled.groupby(frame["value_group"]))
    assert inside <= 0.35 * (scaled ** 2).to_numpy().sum() or len(frame) < 500
    means = frame.groupby("value_group")["revenue"].mean()
    assert list(means.index) == [1, 2, 3, 4, 5] and means.is_monotonic_decreasing
    nobody = dataclasses.replace(t, orders=t.orders.limit(0))
    assert accounts.customer_value_groups(nobody).count() == 0
