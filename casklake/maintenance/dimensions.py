"""Incremental loading of dimension tables from deliveries, without scanning the sales history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import sum_units
from casklake.operators.frames import run_concurrently, union_all_by_name
from casklake.plans import star
from casklake.plans.lake import Lake
from casklake.quality.spellings import cleanse_with_rules
from casklake.sources.parquet import append_missing


def extend_dimensions(
    lake: Lake,
    deliveries: DataFrame,
    holidays: DataFrame,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Append missing dimension rows and report each table's growth.

    The load is append-only and idempotent: existing rows are never updated or deleted.
    """
    incoming_dimensions = star.dimensions(
        cleanse_with_rules(deliveries, rules), holidays
    )

    def extend_dimension(table_name: str) -> DataFrame:
        before = lake.read(table_name)
        append_missing(incoming_dimensions[table_name], lake.path(table_name))
        return _summarize_growth(table_name, before, lake.read(table_name))

    return union_all_by_name(
        run_concurrently(
            lake.spark,
            [
                partial(extend_dimension, table_name)
                for table_name in incoming_dimensions
            ],
        )
    )


def _summarize_growth(
    table_name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    key_col = before.columns[0]
    tagged_keys = union_all_by_name(
        [
            before.select(key_col, F.lit(1).alias("before")),
            after.select(key_col, F.lit(1).alias("after")),
        ]
    )
    counts_by_key = tagged_keys.groupBy(key_col).agg(
        F.count("before").alias("before"), F.count("after").alias("after")
    )
    return counts_by_key.agg(
        F.lit(table_name).alias("table_name"),
        sum_units("before").alias("rows_before"),
        (sum_units("after") - sum_units("before")).alias("rows_added"),
        sum_units("after").alias("rows_after"),
        F.count(F.when(F.col("before") == 0, F.col(key_col))).alias("new_keys"),
    )
