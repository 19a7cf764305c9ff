"""Data quality gate for null keys: each delivery is either published or quarantined in full."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.operators.frames import run_concurrently
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import first_per_group
from casklake.plans import cleansing
from casklake.schemas import VERSION_COLUMNS
from casklake.sources.scratch import materialize, release
from casklake.sources.versioned_table import VersionedTable


def validate_deliveries(records: DataFrame) -> DataFrame:
    """Count records and null invoice numbers per delivery, passing those with no nulls. Expects deduplicated input."""
    return (
        records.groupBy("delivery_date")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.isnull("invoice_number")).alias("null_invoices"),
        )
        .withColumn("passed", F.col("null_invoices") == 0)
    )


class DeliveryQualityGate:
    """Routes deliveries to ``published`` (cleansed) or ``held`` (raw) under ``root``, partitioned by delivery date."""

    def __init__(self, spark: SparkSession, root: str):
        self.published = VersionedTable(spark, f"{root}/published")
        self.held = VersionedTable(spark, f"{root}/held")

    def load(self, deliveries: DataFrame) -> DataFrame:
        """Validate complete deliveries, publish or quarantine each, and report row counts read back from both tables.

        Reloading a delivery overwrites its partition in both tables, so a quarantined delivery is released by
        resending a corrected version.
        """
        deduplicated = materialize(
            first_per_group(deliveries, VERSION_COLUMNS, ["record_id"])
        )
        results = materialize(validate_deliveries(deduplicated))
        records_with_status = join_lookup(
            deduplicated, results.select("delivery_date", "passed"), ["delivery_date"]
        )
        targets = {
            "published_rows": (
                self.published,
                cleansing.cleanse_sales(
                    records_with_status.filter("passed").drop("passed")
                ),
            ),
            "held_rows": (
                self.held,
                records_with_status.filter(~F.col("passed")).drop("passed"),
            ),
        }

        def write_and_count(target: str) -> DataFrame:
            table, records = targets[target]
            dates = table.create_if_missing(
                records.schema, ["delivery_date"]
            ).partitions_of(results)
            # Rebalancing gives a delivery one task, or several if it is too large for one.
            table.append(
                records.hint("rebalance", "delivery_date"),
                replacing=table.files(dates),
                gather=False,
            )
            return (
                table.read(dates)
                .groupBy("delivery_date")
                .agg(F.count("*").alias(target))
            )

        published_counts, held_counts = run_concurrently(
            deliveries.sparkSession,
            [partial(write_and_count, target) for target in targets],
        )
        release(deduplicated)
        return (
            results.join(published_counts, "delivery_date", "left")
            .join(held_counts, "delivery_date", "left")
            .fillna(0)
        )
