"""Sums and ratios that handle nulls and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from casklake.schemas import TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    number = _to_column(value).cast("double")
    return F.when(is_finite(number), number)


def sum_units(value: Column | str) -> Column:
    """Sum a numeric column, treating nulls as 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_amounts(value: Column | str) -> Column:
    """Sum a decimal column of scale 2 exactly, treating nulls as 0."""
    return sum_units(value).cast(TOTAL)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    divisor = _to_column(denominator)
    return F.when(
        divisor > 0, _to_column(numerator).cast("double") / divisor.cast("double")
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def build_hll_sketch(value: Column | str) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch.

    The sketch uses at most 16 kB and has a standard error of about 0.8 percent.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), 14)
