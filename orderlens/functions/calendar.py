"""Calendar parts used by the monthly and daily reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.measures import col


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def month_label(c: Column | str) -> Column:
    """English three-letter month, a space and the year, e.g. 'Jan 2022'."""
    return F.date_format(col(c), "MMM yyyy")


def weekday_monday0(c: Column | str) -> Column:
    """Weekday with Monday 0 to Sunday 6."""
    return F.weekday(col(c))


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(col(c))


def year_range(c: Column | str, year: int) -> Column:
    """date within the calendar year, written as a range so it reaches the Parquet scan."""
    c = col(c)
    return (c >= F.lit(f"{year}-01-01").cast("date")) & (c <= F.lit(f"{year}-12-31").cast("date"))
