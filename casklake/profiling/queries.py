"""Entry points for profiling and sampling the source data, each run against a staging directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.functions.geo import parse_position, split_point
from casklake.functions.parsing import parse_day_first
from casklake.functions.text import standardize
from casklake.operators.sampling import stratified_sample
from casklake.plans.cleansing import CATEGORY_CORRECTIONS
from casklake.plans.staging import Staging
from casklake.profiling import exact, sketches
from casklake.schemas import SALES
from casklake.sources import text_files
from casklake.sources.scratch import materialize, scratch_path

# Categorical columns to check for spelling variants.
CATEGORICAL_COLUMNS = {
    "staging_sales": ("category_name", "county", "city"),
    "staging_holidays": ("holiday",),
    "staging_weather": ("county", "state"),
}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and non-null counts of the three staging tables."""
    staging = Staging(spark, data_dir)
    table_names = ("staging_sales", "staging_holidays", "staging_weather")
    return exact.column_summary({name: staging.table(name) for name in table_names})


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of every numeric staging column."""
    staging = Staging(spark, data_dir)
    return exact.numeric_summary(
        {name: staging.table(name) for name in ("staging_sales", "staging_weather")}
    )


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values of the categorical staging columns to reveal spelling variants."""
    staging = Staging(spark, data_dir)
    tables = {
        name: staging.table(name).select(*columns)
        for name, columns in CATEGORICAL_COLUMNS.items()
    }
    return exact.value_counts(tables)


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric sales column, for when exact quartiles are too expensive."""
    return sketches.estimate_percentiles(
        Staging(spark, data_dir).table("staging_sales")
    )


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each sales column, to size dimensions and identify candidate keys."""
    return sketches.estimate_distinct_counts(
        Staging(spark, data_dir).table("staging_sales")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type from all raw sales lines, and count the non-numeric values."""
    return exact.infer_field_types(
        Staging(spark, data_dir).table("sales_csv"), SALES.names
    )


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the cleansed sales."""
    return exact.preview(Staging(spark, data_dir).sales())


def sample_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% stratified sample that covers every county, and save it as CSV for notebooks."""
    sales = Staging(spark, data_dir).table("staging_sales")
    sampling_key = ("invoice_number", "sales_date", "store_number", "item_number")
    sample = materialize(
        stratified_sample(
            sales, "county_number", fraction=0.01, seed=42, near_key=sampling_key
        )
    )
    text_files.write_headered_csv(sample, scratch_path(spark, "sample"))
    return sample


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct store location with its parsed coordinates and whether they are valid."""
    coordinates = split_point("store_location")
    rule_exprs = {**coordinates, "is_valid": parse_position(**coordinates).isNotNull()}
    return exact.profile_rule_results(
        Staging(spark, data_dir).table("staging_sales"), "store_location", rule_exprs
    )


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct category name with its corrected value."""
    rule_exprs = {
        "corrected_name": standardize(F.col("category_name"), CATEGORY_CORRECTIONS)
    }
    return exact.profile_rule_results(
        Staging(spark, data_dir).table("staging_sales"), "category_name", rule_exprs
    )


def proper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct county spelling with its proper-cased value."""
    rule_exprs = {"proper_name": F.initcap("county")}
    return exact.profile_rule_results(
        Staging(spark, data_dir).table("staging_sales"), "county", rule_exprs
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in the raw sales lines as day-first; unparseable values become null."""
    line = F.col("line")
    lines = (
        Staging(spark, data_dir).table("sales_csv").filter(text_files.has_text(line))
    )
    date_strings = lines.select(
        text_files.split_line(line, SALES.names)["sales_date"].alias("date_text")
    )
    return exact.profile_rule_results(
        date_strings, "date_text", {"sales_date": parse_day_first(F.col("date_text"))}
    )
