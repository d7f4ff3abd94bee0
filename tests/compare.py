"""Compare a Spark result with an independent DuckDB result as multisets."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", str(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, tol: float = 1e-6) -> None:
    a = sorted(rows_of(spark_rows), key=_key)
    b = sorted(rows_of(duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for name, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
            else:
                ok = x == y
            if not ok:
                bad.append((name, x, y, ra, rb))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"


def compare_with_sql(spark_df, con, sql: str, tol: float = 1e-6) -> int:
    """Collect both sides and compare; returns the row count."""
    cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], (duck_cols, cols)
    duck_rows = rel.fetchall()
    assert_same_rows(spark_rows, duck_rows, cols, tol)
    return len(spark_rows)
