"""Entry points for the lake build steps, each run against a staging directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casklake.operators.frames import run_concurrently, union_all_by_name
from casklake.plans import build, cleansing, star, versions
from casklake.plans.lake import Lake
from casklake.plans.staging import Staging
from casklake.sources import feeds
from casklake.sources.scratch import scratch_path

# Dimension keys are not unique, so deduplicate both dimensions on the join key to avoid fan-out.
SPEND_BY_YEAR_WEEKDAY_AND_VENDOR = """
WITH days AS (
    SELECT DISTINCT sales_date, year, weekday FROM time
), spend AS (
    SELECT year, weekday, vendor_number,
           count(*) AS line_count,
           CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
    FROM liquor_sales LEFT JOIN days USING (sales_date)
    GROUP BY year, weekday, vendor_number
), names AS (
    SELECT vendor_number, min(vendor_name) AS vendor_name FROM vendors GROUP BY vendor_number
)
SELECT year, weekday, vendor_number, vendor_name, line_count, total_spend
FROM spend LEFT JOIN names USING (vendor_number)
"""


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless sales CSV files with a fixed schema, keeping rows with malformed fields."""
    return feeds.read_sales(spark, Staging(spark, data_dir).sales_files())


def cleanse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales files, split the store location, correct categories and proper-case the county."""
    return cleansing.cleanse_sales(read_sales_csv(spark, data_dir))


def cleanse_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON holiday calendars and parse their day-first dates."""
    return cleansing.cleanse_holidays(
        feeds.read_holidays(spark, Staging(spark, data_dir).holiday_files())
    )


def cleanse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly weather files by column name into one typed table."""
    return cleansing.cleanse_weather(
        feeds.read_weather(spark, Staging(spark, data_dir).weather_files())
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical sales with the weekly feed; historical rows have no record number or delivery date."""
    staging = Staging(spark, data_dir)
    return union_all_by_name(
        [staging.table("staging_sales"), staging.table("weekly_sales")]
    )


def dim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the items dimension: distinct item attribute combinations, with corrected categories."""
    return star.build_dimension(Staging(spark, data_dir).sales(), "items")


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendors dimension: distinct pairs of vendor number and name."""
    return star.build_dimension(Staging(spark, data_dir).sales(), "vendors")


def dim_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counties dimension: distinct pairs of county number and proper-cased name."""
    return star.build_dimension(Staging(spark, data_dir).sales(), "counties")


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stores dimension: distinct store attribute combinations, with coordinates as strings."""
    return star.build_dimension(Staging(spark, data_dir).sales(), "stores")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: distinct sales dates with calendar and holiday attributes."""
    staging = Staging(spark, data_dir)
    return star.build_time_dimension(staging.sales(), staging.holidays())


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: every invoice line with its county's monthly temperature."""
    staging = Staging(spark, data_dir)
    return star.sales_fact(staging.sales(), staging.weather())


def items_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per item, so that joins do not double-count sales."""
    return versions.get_current_items(Staging(spark, data_dir).sales())


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 store dimension, with validity periods for point-in-time joins."""
    return versions.build_store_history(Staging(spark, data_dir).sales())


def join_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the main sales columns to holidays, repeating a line for each holiday name on its date."""
    staging = Staging(spark, data_dir)
    sales = staging.sales().select(
        "invoice_number", "sales_date", "store_number", "bottles_sold", "sales_usd"
    )
    return star.with_holidays(sales, staging.holidays())


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize current item attributes into the fact table for single-table tools, preserving row count."""
    return versions.with_current_item(
        fact_sales(spark, data_dir), items_current(spark, data_dir)
    )


def join_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the main sales columns to the store version as of the sales date, preserving row count."""
    sales = (
        Staging(spark, data_dir)
        .sales()
        .select("invoice_number", "sales_date", "store_number", "sales_usd")
    )
    return versions.with_store_version(sales, store_history(spark, data_dir))


def build_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived source files and summarise the six output tables."""
    staging = Staging(spark, data_dir)
    source_paths = run_concurrently(
        spark, [staging.sales_files, staging.holiday_files, staging.weather_files]
    )
    return build.build_lake(spark, *source_paths, scratch_path(spark, "lake")).summary()


def query_lake_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lake from the staging tables and query spend by year, weekday and vendor in SQL."""
    staging = Staging(spark, data_dir)
    lake = Lake(spark, scratch_path(spark, "lake"))
    lake.publish(
        star.build_star_schema(staging.sales(), staging.holidays(), staging.weather())
    )
    return lake.sql(SPEND_BY_YEAR_WEEKDAY_AND_VENDOR)


def publish_partitioned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by year and month, and return per-partition statistics."""
    exported = build.export_by_month(
        fact_sales(spark, data_dir), scratch_path(spark, "fact")
    )
    return build.summarize_month_partitions(exported)
