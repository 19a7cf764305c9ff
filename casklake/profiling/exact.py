"""Exact profiling of arbitrary tables. Each profile takes DataFrames keyed by name and scans each once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from casklake.functions.numbers import is_finite
from casklake.operators.frames import (
    collect_literals,
    create_small_df,
    union_all_by_name,
)
from casklake.operators.quantiles import percentile, value_distribution
from casklake.operators.ranking import with_row_number
from casklake.sources.text_files import has_text, split_line


def column_named(name: str) -> Column:
    """Return a backtick-quoted column reference, since names from file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    value = column_named(field.name)
    return (
        F.nanvl(value, F.lit(None))
        if isinstance(field.dataType, DoubleType | FloatType)
        else value
    )


def aggregate_to_rows(
    df: DataFrame, summaries: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates with the same aliases in one pass, returning one row per set."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in summary.items()))
        for summary in summaries
    ]
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, nulls last, so the result is deterministic.

    An upper bound is computed from the first column alone and used as a filter to limit the full scan.
    """
    sort_order = [column_named(name).asc_nulls_last() for name in df.columns]
    first_column = column_named(df.columns[0])
    smallest_values = collect_literals(
        df.select(first_column).orderBy(sort_order[0]), n
    )
    if 0 < n == len(smallest_values):
        df = df.filter(first_column <= smallest_values[-1])
    return df.orderBy(*sort_order).limit(n)


def column_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type, table shape and count of non-null, non-NaN values."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        summaries = [
            {
                "table_name": F.lit(name),
                "column_name": F.lit(field.name),
                "position": F.lit(position),
                "data_type": F.lit(field.dataType.simpleString()),
                "row_count": F.count("*"),
                "column_count": F.lit(len(df.columns)),
                "non_null_count": F.count(nan_to_null(field)),
            }
            for position, field in enumerate(df.schema, start=1)
        ]
        return aggregate_to_rows(df, summaries)

    return union_all_by_name(summarize_table(name, df) for name, df in tables.items())


def column_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type, its row, non-null and exact distinct counts, and min/max if numeric."""
    unpivoted, column_lookup = _unpivot_tables(tables, "string")
    fields = [field for df in tables.values() for field in df.schema]
    data_types = F.lit([field.dataType.simpleString() for field in fields]).cast(
        "array<string>"
    )
    is_numeric = F.col("column").isin(
        [i for i, field in enumerate(fields) if isinstance(field.dataType, NumericType)]
    )
    # Normalize negative zero so that "-0.0" and "0.0" count as one distinct value.
    value = (
        F.when(is_numeric & (F.col("value") == "-0.0"), "0.0")
        .otherwise(F.col("value"))
        .alias("value")
    )
    numeric_value = F.when(is_numeric, F.col("value")).cast("double")
    counts = {
        "row_count": F.sum("count"),
        "non_null_count": F.sum(F.when(F.isnotnull("value"), F.col("count"))),
        "distinct_count": F.count("value"),
    }
    metrics = {
        **counts,
        "minimum": F.min(numeric_value),
        "maximum": F.max(numeric_value),
    }
    frequencies = unpivoted.groupBy("column", value).count()
    column_stats = frequencies.groupBy("column").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    profile = column_lookup.join(column_stats, "column", "left").fillna(0, list(counts))
    return profile.select(
        "table_name",
        "column_name",
        F.get(data_types, "column").alias("data_type"),
        *metrics,
    )


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values."""
    numeric_tables = {
        name: df.select(*map(column_named, get_numeric_columns(df)))
        for name, df in tables.items()
    }
    unpivoted, column_lookup = _unpivot_tables(numeric_tables, "double")
    distribution = value_distribution(
        unpivoted.filter(is_finite("value")), "value", ["column"]
    )

    value = F.col("value")
    occurrences = F.col("occurrences")
    n = F.sum("occurrences")
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.sum(value * occurrences) / n
    )
    # Safe to broadcast: there is only one row per numeric column.
    means = F.broadcast(distribution.groupBy("column").agg(mean.alias("mean")))
    squared_deviations = F.sum(F.pow(value - F.col("mean"), 2) * occurrences)
    column_stats = (
        distribution.join(means, "column")
        .groupBy("column")
        .agg(
            n.alias("value_count"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(squared_deviations, n - 1)).alias("std_dev"),
            F.min(value).alias("minimum"),
            percentile("value", 25).alias("q1"),
            percentile("value", 50).alias("median"),
            percentile("value", 75).alias("q3"),
            F.max(value).alias("maximum"),
        )
    )
    return (
        column_lookup.join(column_stats, "column", "left")
        .drop("column")
        .fillna({"value_count": 0})
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's distinct values as strings, with row counts and sort positions (nulls last)."""
    unpivoted, column_lookup = _unpivot_tables(tables, "string")
    frequencies = unpivoted.groupBy("column", "value").agg(
        F.count("*").alias("row_count")
    )
    ranked = with_row_number(
        frequencies, "position", [F.asc_nulls_last("value")], ["column"]
    )
    return ranked.join(column_lookup, "column").select(
        "table_name", "column_name", "value", "position", "row_count"
    )


def profile_rule_results(
    df: DataFrame, column: str, rule_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return each distinct value of ``column`` with the rule's output and the value's row count."""
    frequencies = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return frequencies.select(
        column, *(expr.alias(name) for name, expr in rule_exprs.items()), "row_count"
    )


def infer_field_types(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Count the missing, integer, fractional and non-numeric values in each field of the CSV ``line`` column.

    ``inferred_type`` is the narrowest of integer, double and string that fits all values, so
    ``text_count`` is the number of values that prevent inferring a numeric type.
    """
    parsed = lines.filter(has_text(F.col("line"))).select(
        split_line(F.col("line"), field_names).alias("fields")
    )
    unpivoted = parsed.select(
        F.posexplode(F.array(*(f"fields.{name}" for name in field_names))).alias(
            "index", "text"
        )
    )
    text = F.col("text")
    value_type = (
        F.when(F.isnull(text), "missing")
        .when(text.rlike(r"\A-?\d+\z"), "whole")
        .when(text.rlike(r"\A-?\d+\.\d+\z"), "fraction")
        .otherwise("text")
    )
    type_counts = unpivoted.groupBy(
        (F.col("index") + 1).alias("position"), value_type.alias("kind")
    ).count()
    count_exprs = [
        F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in ("missing", "whole", "fraction", "text")
    ]
    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when(F.col("fraction_count") > 0, "double")
        .when(F.col("whole_count") > 0, "integer")
        .otherwise("string")
    )
    all_fields = create_small_df(
        lines.sparkSession,
        enumerate(field_names, start=1),
        "position int, column_name string",
    )
    field_stats = (
        all_fields.join(type_counts, "position", "left")
        .groupBy("position", "column_name")
        .agg(*count_exprs)
    )
    return field_stats.withColumn("inferred_type", inferred_type)


def _unpivot_tables(
    tables: Mapping[str, DataFrame], data_type: str
) -> tuple[DataFrame, DataFrame]:
    """Return the tables unpivoted to (``column`` ID, ``value``) rows, and a lookup from ID to table and column name.

    Grouping by an integer ID is much cheaper than grouping by two strings.
    """
    spark = next(iter(tables.values())).sparkSession
    lookup_rows, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        renamed = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
        values = F.array(
            *(F.col(name).cast(data_type) for name in renamed.columns)
        ).cast(f"array<{data_type}>")
        exploded = renamed.select(F.posexplode(values))
        unpivoted_dfs.append(
            exploded.select(F.col("pos") + len(lookup_rows), "col").toDF(
                "column", "value"
            )
        )
        lookup_rows += [
            (column_id, table_name, name)
            for column_id, name in enumerate(df.columns, start=len(lookup_rows))
        ]
    return union_all_by_name(unpivoted_dfs), create_small_df(
        spark, lookup_rows, "column int, table_name string, column_name string"
    )
