"""The exact rounding helper against Python's exact fractions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.measures import ratio


def half_away(q: Fraction, places: int) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    scaled = (Decimal(abs(q.numerator)) * (10 ** places) * 2 + q.denominator) // (2 * q.denominator)
    value = Decimal(scaled) / (10 ** places)
    return float(-value if d < 0 else value)


cents = st.integers(min_value=-10**12, max_value=10**12)
counts = st.integers(min_value=1, max_value=10**6)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40), st.sampled_from([0, 1, 2, 4]),
       st.sampled_from([1, 100]))
def test_ratio_is_exact(spark, pairs, places, factor):
    rows = [(Decimal(n).scaleb(-2), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d long")
    got = [r[0] for r in df.select(ratio("n", "d", places, factor)).collect()]
    want = [half_away(Fraction(n, 100) * factor / d, places) for n, d in pairs]
    assert got == want


def test_boundaries_and_zero(spark):
    df = spark.createDataFrame([(Decimal("20.01"), 1), (Decimal("40.01"), 2), (Decimal("-0.05"), 10),
                                (Decimal("7.00"), 0), (None, 3)], "n decimal(18,2), d long")
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [20.01, 20.01, -0.01, None, None]
    assert Decimal("20.005").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("20.01")


def test_ratio_of_integers(spark):
    df = spark.range(1).select(F.lit(1).alias("a"), F.lit(8).alias("b"), F.lit(3).alias("c"))
    got = df.select(ratio("a", "b", 2, 100), ratio("a", "c", 1, 100)).collect()[0]
    assert tuple(got) == (12.5, 33.3)
