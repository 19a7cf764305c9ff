"""The end-to-end batch job: read, cleanse, model, validate and write."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.functions.numbers import sum_amounts, sum_units
from casklake.operators.frames import run_concurrently
from casklake.plans import cleansing, star
from casklake.plans.lake import Lake
from casklake.quality import checks
from casklake.quality.quarantine import quarantine_lines
from casklake.quality.spellings import cleanse_with_rules
from casklake.schemas import FACT, LAKE_TABLES, MONTH_COLUMNS, SALES
from casklake.sources import feeds
from casklake.sources.location import Location
from casklake.sources.parquet import write_parquet
from casklake.sources.scratch import materialize, materialize_all, release, scratch_path
from casklake.sources.text_files import read_lines

# Fact table storage layouts: unpartitioned, partitioned by month, or partitioned by month and versioned.
FACT_LAYOUTS = {
    "flat": star.sales_fact,
    "monthly": star.monthly_fact,
    "updatable": star.updatable_fact,
}

# No output table uses these columns of the cleansed sales, so they are pruned and never parsed.
_UNUSED_COLUMNS = ("category", "volume_sold_gallons", "latitude", "longitude")


def build_lake(
    spark: SparkSession,
    sales_path: str,
    holidays_path: str,
    weather_path: str,
    root: str,
    *,
    files: int | Mapping[str, int] | None = None,
    if_exists: str = "fail",
    strict: bool = False,
    fact_layout: str = "flat",
    quarantine_path: str | None = None,
    rules: DataFrame | None = None,
) -> Lake:
    """Build the star schema from the three raw sources and publish it under ``root``.

    Each source is parsed once into columnar scratch storage, which is released at the end. Each table
    reads only the columns it needs from there. The quality checks run before anything is written to
    ``root``. A failed read or write fails the job.

    Args:
        files: The number of files per table, or per partition of a fact table partitioned by month. Either one
            value for all tables or a mapping by table name. By default Spark decides.
        if_exists: ``"fail"`` raises if output exists, ``"replace"`` overwrites it, and ``"resume"``
            keeps the tables that an interrupted run completed and writes only the rest.
        strict: Raise :class:`~casklake.quality.checks.QualityError` when a check fails, instead of
            logging the failure and continuing.
        fact_layout: One of the :data:`FACT_LAYOUTS`. Weekly merges and backfills need ``"updatable"``.
        quarantine_path: A new directory for malformed sales lines, which are then excluded from the lake. By
            default every line is kept, with invalid fields set to null.
        rules: Additional spelling corrections, as returned by :func:`~casklake.quality.spellings.propose_rules`.
            Pass the same rules to later updates of the lake.
    """
    if fact_layout not in FACT_LAYOUTS:
        raise ValueError(
            f"fact_layout must be one of {tuple(FACT_LAYOUTS)}, not {fact_layout!r}"
        )
    lake = Lake(spark, root)
    pending = lake.tables_to_write(LAKE_TABLES, if_exists)
    if not pending:
        return lake
    if quarantine_path and Location(spark, quarantine_path).exists():
        if (
            if_exists != "resume"
            or not Location(spark, f"{quarantine_path}/_SUCCESS").exists()
        ):
            raise FileExistsError(
                f"{quarantine_path} already exists; name a new folder for the malformed lines"
            )
        # The interrupted run already quarantined the malformed lines, so send this run's copy to scratch.
        quarantine_path = scratch_path(spark, "quarantine")

    sales, holidays, weather = run_concurrently(
        spark,
        [
            lambda: _load_sales(spark, sales_path, quarantine_path, rules),
            lambda: materialize(
                cleansing.cleanse_holidays(feeds.read_holidays(spark, holidays_path))
            ),
            lambda: materialize(
                cleansing.cleanse_weather(feeds.read_weather(spark, weather_path))
            ),
        ],
    )
    dimensions = {
        name: df
        for name, df in star.dimensions(sales, holidays).items()
        if name in pending
    }
    tables = dict(zip(dimensions, materialize_all(spark, dimensions.values())))
    if FACT in pending:
        tables[FACT] = FACT_LAYOUTS[fact_layout](sales, weather)

    checks.enforce_checks(checks.check_tables(tables), strict)
    lake.publish(tables, if_exists, files)
    release(sales, holidays, weather, *tables.values())
    return lake


def _load_sales(
    spark: SparkSession, path: str, quarantine_path: str | None, rules: DataFrame | None
) -> DataFrame:
    def cleanse_and_materialize(sales: DataFrame) -> DataFrame:
        return materialize(cleanse_with_rules(sales, rules).drop(*_UNUSED_COLUMNS))

    if quarantine_path is None:
        return cleanse_and_materialize(feeds.read_sales(spark, path))
    accepted_path = scratch_path(spark, "accepted")
    quarantine_lines(read_lines(spark, path), accepted_path, quarantine_path)
    sales = cleanse_and_materialize(spark.read.schema(SALES).parquet(accepted_path))
    Location(spark, accepted_path).remove_if_own()
    return sales


def export_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact table to a new directory as plain Parquet, partitioned by year and month.

    Returns the written table, which supports partition pruning on ``sales_year`` and ``sales_month``.
    Rows without a date share one partition in which both are null.
    """
    df = star.with_month(fact)
    write_parquet(df, path, MONTH_COLUMNS)
    return fact.sparkSession.read.schema(df.schema).parquet(path)


def summarize_month_partitions(exported_df: DataFrame) -> DataFrame:
    """Return control totals and the file count for each partition written by :func:`export_by_month`."""
    return (
        exported_df.withColumn("file", F.col("_metadata.file_name"))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            sum_units("bottles_sold").alias("total_bottles"),
            sum_amounts("sales_usd").alias("total_spend"),
            F.count("climate_temp").alias("rows_with_temperature"),
            F.count_distinct("file").alias("file_count"),
        )
    )
