"""Entry points for running quality checks, audits and repairs on a staging directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.plans import star
from casklake.plans.staging import Staging
from casklake.quality import (
    audits,
    checks,
    drift,
    duplicates,
    quarantine,
    repairs,
    spellings,
)
from casklake.sources.scratch import scratch_path


def lake_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no star schema table is empty and that every fact row has an invoice number."""
    staging = Staging(spark, data_dir)
    return checks.check_tables(
        star.build_star_schema(staging.sales(), staging.holidays(), staging.weather())
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dimension, count the fact rows that do not match exactly one dimension row."""
    staging = Staging(spark, data_dir)
    return checks.check_foreign_keys(
        star.build_star_schema(staging.sales(), staging.holidays(), staging.weather())
    )


def reconcile_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts and spend between the source sales and the fact table."""
    staging = Staging(spark, data_dir)
    sales = staging.sales()
    return checks.reconcile_fact(sales, star.sales_fact(sales, staging.weather()))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's per-column null rates with the historical baseline, and flag spikes."""
    staging = Staging(spark, data_dir)
    return drift.detect_null_rate_drift(
        staging.table("weekly_sales"), staging.table("staging_sales")
    )


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that fail the not-null check on the invoice number."""
    staging = Staging(spark, data_dir)
    return star.sales_fact(staging.sales(), staging.weather()).filter(
        F.isnull("invoice_number")
    )


def quarantine_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid raw sales lines as a typed table, and return the invalid ones with their rejection reasons."""
    lines = Staging(spark, data_dir).table("sales_csv")
    return quarantine.quarantine_lines(
        lines, scratch_path(spark, "accepted"), scratch_path(spark, "quarantine")
    )


def check_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and conflicting invoice numbers."""
    return audits.find_invoice_number_issues(
        Staging(spark, data_dir).table("staging_sales")
    )


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per invoice number, and quarantine rows with missing or conflicting keys."""
    output_paths = scratch_path(spark, "unique"), scratch_path(spark, "quarantine")
    return duplicates.publish_deduplicated_lines(
        Staging(spark, data_dir).sales(), *output_paths
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys and the spend that joining on them would overcount."""
    return audits.find_key_conflicts(Staging(spark, data_dir).sales())


def check_amount_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose dollars, litres or gallons are inconsistent with their bottle count."""
    return audits.find_amount_mismatches(Staging(spark, data_dir).sales())


def weather_match_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why sales have no matching temperature, by county and month."""
    staging = Staging(spark, data_dir)
    return audits.find_weather_gaps(staging.sales(), staging.weather())


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose amount is an outlier for their item."""
    return audits.find_outliers(Staging(spark, data_dir).sales())


def fill_missing_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counties from other sales lines for the same store."""
    return repairs.impute_counties(Staging(spark, data_dir).sales())


def estimate_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a temperature for each county-month that has sales but no reading."""
    staging = Staging(spark, data_dir)
    return repairs.estimate_temperatures(
        staging.sales(), staging.weather(), propose_cleansing_rules(spark, data_dir)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate labels as candidates for new cleansing rules."""
    return spellings.find_spelling_variants(
        Staging(spark, data_dir).table("staging_sales")
    )


def propose_cleansing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster category, county, vendor and holiday spellings, and propose a standard form for each cluster."""
    staging = Staging(spark, data_dir)
    return spellings.propose_rules(
        staging.table("staging_sales"), staging.holidays(), staging.weather()
    )


def apply_cleansing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize category, county and vendor names in the staged sales using the proposed rules."""
    rules = propose_cleansing_rules(spark, data_dir)
    return spellings.apply_rules(Staging(spark, data_dir).table("staging_sales"), rules)
