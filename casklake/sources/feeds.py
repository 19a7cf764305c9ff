"""Read the three raw sources and the weekly feed into their staging schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from casklake import schemas
from casklake.sources import text_files


def read_sales(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read sales CSV files with the fixed 24-field schema. Malformed fields become null and their rows are kept."""
    return text_files.read_typed_csv(spark, path, schemas.SALES, header)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Read holiday calendars stored as multiline JSON arrays, leaving dates as strings."""
    records = text_files.read_json_arrays(
        spark, path, text_files.text_schema(schemas.HOLIDAY_FIELDS)
    )
    return records.withColumnsRenamed(schemas.HOLIDAY_FIELDS)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly weather CSV files, allowing reordered, missing or extra columns."""
    raw_df = text_files.read_headered_csv(spark, path, schemas.WEATHER_HEADERS)
    return text_files.cast_to_schema(raw_df, schemas.WEATHER)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the weekly feed's Parquet files."""
    return spark.read.schema(schemas.DELIVERIES).parquet(path)


def stream_sales(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream headerless sales CSV files, parsed as in :func:`read_sales`."""
    return text_files.parse_lines(
        _create_stream_reader(spark, files_per_batch).text(path), schemas.SALES
    )


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the weekly feed's Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.DELIVERIES)
        .parquet(path)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips a new file whose timestamp is a week older than the newest it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
