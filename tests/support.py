"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from casklake import schemas
from casklake.operators.joins import BROADCAST_LIMIT
from casklake.plain_sql import load_plain_sql
from casklake.plans import cleansing
from casklake.plans.staging import TABLES
from casklake.sources.location import Location

day = datetime.date.fromisoformat

# Disable broadcast joins and partition coalescing so small inputs exercise the same code paths as large ones.
CLUSTER_LIKE_SETTINGS = {
    BROADCAST_LIMIT: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Create an Arrow table from dict rows. Omitted columns are null; dates and amounts may be strings."""
    converters = {
        schemas.DATE: lambda value: day(str(value)),
        schemas.AMOUNT: lambda value: Decimal(str(value)),
    }

    def convert(name: str, value: object) -> object:
        converter = converters.get(schema[name].dataType)
        return converter(value) if converter and value is not None else value

    records = [
        {name: convert(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_sales_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a cleansed sales DataFrame."""
    return cleansing.cleanse_sales(create_df(spark, schemas.SALES, rows))


def create_weather_df(spark: SparkSession, readings: Iterable[tuple]) -> DataFrame:
    """Create a cleansed weather DataFrame from (county, year, month, temperature) tuples."""
    rows = [
        dict(zip(("county", "year", "month", "average_temperature"), reading))
        for reading in readings
    ]
    return cleansing.cleanse_weather(create_df(spark, schemas.WEATHER, rows))


def create_holidays_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a cleansed holidays DataFrame from (date string, name) tuples."""
    rows = [{"date_text": date_text, "holiday": name} for date_text, name in records]
    return cleansing.cleanse_holidays(create_df(spark, schemas.HOLIDAYS, rows))


def write_staging(staging_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all staging tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            staging_dir / f"{name}.parquet",
        )
    return str(staging_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls last."""

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.7g}"))
        return (2, 0) if value is None else (0, value)

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        (tuple(row) for row in rows), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float | int):
            return (math.isnan(a) and math.isnan(b)) or math.isclose(
                a, b, rel_tol=1e-9, abs_tol=1e-9
            )
        return a == b

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip_longest(
        actual_rows, expected_rows, fillvalue=()
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the named plain SQL query run in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(load_plain_sql(query_name)).to_arrow_table()
    actual_schema = actual_df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, wanted {expected_schema}"

    # EXCEPT ALL removes exact matches quickly; only the remaining rows are compared with a tolerance.
    connection.register("actual", actual_df.toArrow())
    connection.register("expected", expected)
    assert_same_rows(
        connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall(),
        connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall(),
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of rows its tasks read from files."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    job_infos = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def list_data_files(data_dir: Path | str) -> set[Path]:
    return set(Path(data_dir).rglob("part-*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_before_recording(
    fragment: str, raised_as: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Simulate a crash after the data write, just before metadata is committed to a path containing ``fragment``."""
    original_write_json = Location.write_json

    def write_or_crash(location: Location, value: object) -> None:
        if fragment in str(location):
            raise SimulatedCrash
        original_write_json(location, value)

    with mock.patch.object(Location, "write_json", write_or_crash), pytest.raises(
        raised_as
    ):
        yield
