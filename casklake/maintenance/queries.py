"""End-to-end maintenance jobs that read a staging directory and write their tables to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.maintenance import fact
from casklake.maintenance.dashboard import DailyDashboard
from casklake.maintenance.dimensions import extend_dimensions
from casklake.maintenance.gate import DeliveryQualityGate
from casklake.maintenance.restatements import compute_restatements
from casklake.plans import cleansing, star
from casklake.plans.lake import Lake
from casklake.plans.staging import Staging
from casklake.schemas import FACT_COLUMNS
from casklake.sources import feeds
from casklake.sources.scratch import scratch_path
from casklake.sources.versioned_table import VersionedTable


def weekly_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table, upsert the weekly deliveries, and return the result."""
    staging = Staging(spark, data_dir)
    table = _create_initial_fact(staging)
    fact.merge_deliveries(
        table,
        staging.table("weekly_sales"),
        staging.weather(),
        scratch_path(spark, "quarantine"),
    )
    return table.read().select(*FACT_COLUMNS)


def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table, merge deliveries in three batches, compact it, and return monthly row and file counts."""
    staging, num_batches = Staging(spark, data_dir), 3
    table = _create_initial_fact(staging)
    deliveries = staging.table("weekly_sales")
    quarantine_path = scratch_path(spark, "quarantine")
    day = F.unix_date("delivery_date")
    first_day, last_day = (
        bound or 0 for bound in deliveries.agg(F.min(day), F.max(day)).first()
    )
    batch_id = F.floor((day - first_day) * num_batches / (last_day - first_day + 1))
    for i in range(num_batches):
        fact.merge_deliveries(
            table, deliveries.filter(batch_id == i), staging.weather(), quarantine_path
        )
    return fact.compact_fact(table)


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivery restated the monthly totals, split into new lines and corrections."""
    staging = Staging(spark, data_dir)
    return compute_restatements(
        staging.table("staging_sales"), staging.table("weekly_sales")
    )


def backfill_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table, replace placeholder temperatures with weather file measurements, and return it."""
    staging = Staging(spark, data_dir)
    table = _create_initial_fact(staging)
    fact.backfill_temperatures(
        table,
        cleansing.cleanse_weather(feeds.read_weather(spark, staging.weather_files())),
    )
    return table.read().select(*FACT_COLUMNS)


def weekly_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five dimension tables, insert new rows from the deliveries, and report how much each grew."""
    staging = Staging(spark, data_dir)
    holidays = staging.holidays()
    lake = Lake(spark, scratch_path(spark, "lake"))
    lake.publish(star.dimensions(staging.sales(), holidays))
    return extend_dimensions(lake, staging.table("weekly_sales"), holidays)


def gated_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the deliveries with no missing invoice numbers, and return a load report."""
    gate = DeliveryQualityGate(spark, scratch_path(spark, "deliveries"))
    return gate.load(Staging(spark, data_dir).table("weekly_sales"))


def refresh_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the daily county totals, refresh them with the deliveries, and return the result."""
    staging = Staging(spark, data_dir)
    dashboard = DailyDashboard(
        scratch_path(spark, "dashboard"), staging.table("staging_sales")
    )
    dashboard.start()
    dashboard.refresh(staging.table("weekly_sales"))
    return dashboard.read()


def _create_initial_fact(staging: Staging) -> VersionedTable:
    table = VersionedTable(staging.spark, scratch_path(staging.spark, "fact"))
    fact.initialize_fact(table, staging.sales(), staging.weather())
    return table
