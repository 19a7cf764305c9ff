"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import integer_divide
from casklake.operators.ranking import with_running_sums


def value_distribution(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the cumulative frequency distribution, with one row per group and distinct non-null value.

    ``occurrences`` is the value's row count, ``at_or_below`` the cumulative count including that value, and
    ``final_at_or_below`` the group total.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("occurrences"))
    )
    return with_running_sums(
        counts, {"at_or_below": F.col("occurrences")}, [value_col], group_by
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for an exact, linearly interpolated percentile over a :func:`value_distribution`.

    The result is the value at zero-based position ``percent / 100 * (n - 1)``. Decimals stay exact.
    """
    scaled_position = (F.col("final_at_or_below") - 1) * percent

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("at_or_below") > position, F.col(value_col)))

    lower = value_at(integer_divide(scaled_position, 100))
    upper = value_at(integer_divide(scaled_position + 99, 100))
    fraction = (F.max(scaled_position) % 100 / 100).cast("decimal(2,2)")
    return lower + (upper - lower) * fraction


def exact_percentiles(
    df: DataFrame, value_col: str, group_by: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Return one row per group, with its ``value_count`` and a column for each named percentile.

    Unlike Spark's built-in exact percentile, this does not collect a group's distinct values in a single task.
    """
    return (
        value_distribution(df, value_col, group_by)
        .groupBy(*group_by)
        .agg(
            F.sum("occurrences").alias("value_count"),
            *(
                percentile(value_col, percent).alias(name)
                for name, percent in percents.items()
            ),
        )
    )
