"""Calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract the day of month, ISO week, month, calendar year and weekday (1 is Sunday).

    The year is not the ISO week-based year, so 1 January 2016 is reported as week 53 of 2016.
    """
    return {
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
        "month": F.month(date),
        "year": F.year(date),
        "weekday": F.dayofweek(date),
    }


def to_month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0, for month arithmetic and range window frames."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert an index from :func:`to_month_index` to the first day of that month."""
    return F.make_date(F.floor(month_index / 12), F.pmod(month_index, 12) + 1, F.lit(1))
