"""Shared measures: populations, exact rounding, ratios and tiers.

Money is decimal end to end, and every rounded figure is rounded half away
from zero from the exact value.  A ratio such as a margin or a mean is
computed from integer-scaled decimals with an exact floor division, so the
result never depends on how a double happened to land near a rounding
boundary, nor on how Spark partitioned the sum.  Only the final figure is cast
to double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERED = "Delivered"

# Fixed-point step used to turn decimal inputs (at most four places: money has
# two, discounts and re-read rounded figures four) into exact integers.
_UNIT_SCALE = 4


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivered(orders: DataFrame) -> DataFrame:
    """Order rows whose status is exactly 'Delivered'; repeats are kept."""
    return orders.filter(F.col("status") == F.lit(DELIVERED))


def exact(c: Column | str, scale: int = _UNIT_SCALE) -> Column:
    """A value as a decimal with ``scale`` places.

    For a double that holds an already rounded figure (two or four places),
    the cast recovers that figure exactly.
    """
    return col(c).cast(f"decimal(38,{scale})")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def _units(c: Column) -> Column:
    """The exact integer number of 10^-4 steps in a decimal or integer value."""
    return (c.cast(f"decimal(38,{_UNIT_SCALE})") * F.lit(10 ** _UNIT_SCALE)).cast("decimal(38,0)")


def ratio(num: Column | str, den: Column | str, places: int = 2, factor: int = 1) -> Column:
    """round(factor * num / den, places), half away from zero, as a double.

    Exact for integer and decimal inputs with at most four places.  Null when
    either side is null or the divisor is 0.
    """
    x = _units(col(num)) * F.lit(factor)
    y = _units(col(den))
    ax, ay = F.abs(x), F.abs(y)
    top = ax * F.lit(2 * 10 ** places) + ay
    bottom = ay * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast("decimal(38,0)").cast("double")
    magnitude = quotient / F.lit(float(10 ** places))
    signed = F.when((x < 0) != (y < 0), -magnitude).otherwise(magnitude)
    return F.when(y != 0, F.when(x == 0, F.lit(0.0)).otherwise(signed))


def mean(c: Column | str, places: int = 2, factor: int = 1) -> Column:
    """Rounded mean that skips nulls; null over no values (aggregate)."""
    c = col(c)
    return ratio(F.sum(exact(c)), F.count(c), places, factor)


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """round(100 * part / whole, places); null when whole is 0 or null."""
    return ratio(part, whole, places, factor=100)


def money(c: Column | str, places: int = 2) -> Column:
    """A decimal sum rounded half away from zero, as a double."""
    return F.round(col(c), places).cast("double")


def margin(profit: Column | str, revenue: Column | str) -> Column:
    """round(100 * profit / revenue, 2); null when revenue is 0 or null."""
    return pct(profit, revenue, 2)


def profit_of(revenue: str = "revenue", cogs: str = "cogs") -> Column:
    """revenue - cogs, null when either is null."""
    return F.col(revenue) - F.col(cogs)


def tier(value: Column | str, bounds: list[tuple[float, str]], otherwise: str | None,
         strict: bool = True) -> Column:
    """A ``when`` chain: the first (bound, label) whose test passes wins.

    With ``strict`` the test is value < bound, else value >= bound.  A null
    value matches no bound and falls to ``otherwise``.
    """
    value = col(value)
    expr = None
    for bound, label in bounds:
        test = value < F.lit(bound) if strict else value >= F.lit(bound)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def exact_mean_sql(expr: str, places: int, scale: int = 4) -> str:
    """SQL text for a rounded mean computed exactly in integers.

    ``expr`` must hold values with at most ``scale`` decimal places; the mean
    is rounded half away from zero to ``places`` places.  Used by the SQL
    statements that state a query's result independently of Spark.
    """
    unit = 10 ** scale
    total = f"CAST(sum(round(({expr}) * {unit})) AS HUGEINT)"
    n = f"count({expr})"
    top = f"(2 * abs({total}) * {10 ** places} + {unit} * {n})"
    return (f"CAST(sign({total}) * ({top} // nullif(2 * {unit} * {n}, 0)) AS DOUBLE) "
            f"/ {10 ** places}")
