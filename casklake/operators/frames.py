"""Small building blocks for combining and running DataFrames."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_NUMBERS_PER_CHUNK = 100_000


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.where(reduce(operator.and_, (F.isnotnull(name) for name in columns)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that, once selected, Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all hashable columns. The result does not depend on row order within a task."""
    hashable_columns = [
        name for name, dtype in df.dtypes if not re.search(r"map<|\bvariant", dtype)
    ]
    return (
        F.xxhash64("*")
        if hashable_columns == df.columns
        else F.xxhash64(*hashable_columns)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_literals(df: DataFrame, n: int) -> list[Column]:
    """Collect the non-null values in the first ``n`` rows of a single-column DataFrame as filter literals.

    Values are collected as strings because Python and Java handle pre-Gregorian dates differently.
    """
    (field,) = df.schema
    rows = df.toDF("value").select(F.col("value").cast("string")).take(n)
    return [F.lit(value).cast(field.dataType) for (value,) in rows if value is not None]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    The partition count is explicit because AQE would otherwise coalesce partitions by their pre-fan-out size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def explode_range(df: DataFrame, limit: Column, output_col: str) -> DataFrame:
    """Explode each row into ``limit`` rows, numbered from 1 in ``output_col``.

    The range is generated in chunks distributed across tasks, so ``limit`` can be in the billions. Spark
    still estimates the result at the size of its input, so callers must prevent it from being auto-broadcast.
    """
    chunk_size = F.lit(_NUMBERS_PER_CHUNK).cast("long")
    chunk_start = F.col("_first")
    chunks = df.where(limit >= 1).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), limit.cast("long"), chunk_size))
    )
    numbers = F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, limit))
    return (
        repartition_for_fanout(chunks, *chunks.columns)
        .withColumn(output_col, F.explode(numbers))
        .drop("_first")
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the jobs concurrently and return their results, so that small writes do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
