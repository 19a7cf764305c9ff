"""Approximate profiling with fixed-size sketches, in a single pass and without shuffling the raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import build_hll_sketch, finite_or_null
from casklake.profiling.exact import (
    column_named,
    get_numeric_columns,
    aggregate_to_rows,
    nan_to_null,
)

# A KLL sketch of this size has a normalized rank error of about 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def estimate_percentiles(
    df: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Return the finite value count and an observed value near each percentile, for every numeric column."""
    summaries = [
        {
            "column_name": F.lit(name),
            "value_count": F.count(finite_or_null(column_named(name))),
            "sketch": F.kll_sketch_agg_double(
                finite_or_null(column_named(name)), QUANTILE_SKETCH_SIZE
            ),
        }
        for name in get_numeric_columns(df)
    ]
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.when(
        F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
    )
    return (
        aggregate_to_rows(df, summaries)
        .select(
            "*",
            estimates.alias("estimates"),
            F.posexplode(F.lit(list(percentiles))).alias("index", "percent"),
        )
        .select(
            "column_name",
            "percent",
            "value_count",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of each column's non-null, non-NaN values."""
    columns = {field.name: nan_to_null(field) for field in df.schema}
    summaries = [
        {
            "column_name": F.lit(name),
            "non_null_count": F.count(column),
            "sketch": build_hll_sketch(column),
        }
        for name, column in columns.items()
    ]
    estimate = F.least(F.hll_sketch_estimate("sketch"), "non_null_count")
    return aggregate_to_rows(df, summaries).select(
        "column_name", "non_null_count", estimate.alias("distinct_estimate")
    )
