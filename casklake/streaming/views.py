"""Materialized views maintained incrementally from the stream of weekly deliveries.

Corrections can arrive years late and duplicates at any time, so no watermark could safely expire
streaming state. State is stored in Parquet tables instead, and each micro-batch is applied
idempotently. Arrival order and batch boundaries do not affect the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casklake.functions.geo import split_point
from casklake.functions.numbers import sum_amounts, sum_units
from casklake.maintenance.compaction import merge_recent_loads
from casklake.maintenance.deliveries import LINE_COLUMNS, LineLedger
from casklake.operators.frames import filter_not_null
from casklake.operators.joins import filter_by_keys
from casklake.plans.versions import STORE_ATTRIBUTES
from casklake.schemas import STORE_FIELDS, VERSION_COLUMNS
from casklake.sources.versioned_table import VersionedTable
from casklake.streaming.triggers import with_trigger

LATE_THRESHOLD_DAYS = 7


class DeliveryView(ABC):
    """Base class for a materialized view stored under ``root`` alongside its streaming checkpoint."""

    # Input columns required by the view; all others are pruned from the stream.
    columns: list[str]
    # DDL schema of the stored table.
    layout: str

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def start(
        self, deliveries_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every ``interval`` or, by default, processes the available data and stops."""
        self._stored().create_if_missing(StructType.fromDDL(self.layout))
        writer = deliveries_df.select(*self.columns).writeStream.foreachBatch(
            self._apply
        )
        return with_trigger(
            writer.option("checkpointLocation", f"{self._root}/progress"), interval
        ).start()

    def read(self) -> DataFrame:
        """Read the view as of the latest committed batch. It is empty until the first batch commits."""
        return self._stored().read()

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""

    def _stored(self, name: str = "table") -> VersionedTable:
        return VersionedTable(self._spark, f"{self._root}/{name}")


class WeeklyTotals(DeliveryView):
    """Line count, bottles and spend per week and county, based on the latest version of each invoice line.

    A correction retracts the values of the version it supersedes. Groups with no remaining lines are dropped.
    """

    columns = ["invoice_number", *VERSION_COLUMNS, *LINE_COLUMNS]
    layout = "week_start date, county_number double, line_count bigint, total_bottles bigint, total_spend decimal(20,2)"

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_table = self._stored()
        ledger = LineLedger(self._spark, f"{self._root}/ledger")
        ledger.record(batch_df)

        sign = F.col("sign").cast("long")
        changes_df = filter_not_null(
            ledger.changes_since(totals_table.mark or 0), "sales_date"
        ).select(
            F.trunc("sales_date", "week").alias("week_start"),
            "county_number",
            sign.alias("line_count"),
            (sign * F.col("bottles_sold")).alias("total_bottles"),
            F.when(sign > 0, F.col("sales_usd"))
            .otherwise(-F.col("sales_usd"))
            .alias("total_spend"),
        )
        updated_df = (
            changes_df.unionByName(totals_table.read())
            .groupBy("week_start", "county_number")
            .agg(
                F.sum("line_count").alias("line_count"),
                sum_units("total_bottles").alias("total_bottles"),
                sum_amounts("total_spend").alias("total_spend"),
            )
        )
        totals_table.write(
            updated_df.filter(F.col("line_count") > 0), mark=ledger.last_entry
        )
        ledger.condense()


class CurrentStores(DeliveryView):
    """One row per store, with the attributes from its latest sale and its first and last sales dates.

    Version columns are stored with each row, so a late-arriving record for an older sale does not overwrite it.
    """

    columns = ["store_number", *STORE_FIELDS, "sales_date", *VERSION_COLUMNS]
    layout = (
        "store_number double, store_name string, address string, city string, zipcode int, latitude string, "
        "longitude string, first_sale date, last_sale date, delivery_date date, record_id bigint"
    )

    def read(self) -> DataFrame:
        return super().read().drop(*VERSION_COLUMNS)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stores_table = self._stored()
        sales_date = F.col("sales_date")
        updates_df = filter_not_null(batch_df, "store_number").withColumns(
            {
                **split_point("store_location"),
                "first_sale": sales_date,
                "last_sale": sales_date,
            }
        )
        latest_record = F.max(
            F.struct("last_sale", *VERSION_COLUMNS, *STORE_ATTRIBUTES)
        )
        merged_df = (
            updates_df.select(*stores_table.schema.names)
            .union(stores_table.read())
            .groupBy("store_number")
            .agg(latest_record.alias("latest"), F.min("first_sale").alias("first_sale"))
            .select("store_number", "first_sale", "latest.*")
        )
        stores_table.write(merged_df.select(*stores_table.schema.names))


class DeliveryMonitor(DeliveryView):
    """Data quality counts per delivery: rows received, distinct records, null invoices, null dates and late records.

    Each batch is appended to a log of received records, from which the affected deliveries' metrics are recomputed.
    """

    columns = ["invoice_number", "sales_date", *VERSION_COLUMNS]
    layout = (
        "delivery_date date, received_rows bigint, record_count bigint, null_invoices bigint, "
        "undated_records bigint, late_records bigint, longest_delay int"
    )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self._stored("received")
        report_table = self._stored()
        checks = {
            "unnumbered": F.isnull("invoice_number"),
            "delay": F.datediff("delivery_date", "sales_date"),
        }
        if log_table.mark is None or log_table.mark < batch_id:
            log_table.append(
                batch_df.withColumns(checks).groupBy(*VERSION_COLUMNS, *checks).count(),
                mark=batch_id,
            )

        batch_dates_df = batch_df.select("delivery_date").distinct()
        stats_df = (
            filter_by_keys(log_table.read(), batch_dates_df, "delivery_date")
            .groupBy(*VERSION_COLUMNS, *checks)
            .agg(F.sum("count").alias("copies"))
            .groupBy("delivery_date")
            .agg(
                F.sum("copies").alias("received_rows"),
                F.count("*").alias("record_count"),
                F.count_if("unnumbered").alias("null_invoices"),
                F.count_if(F.isnull("delay")).alias("undated_records"),
                F.count_if(F.col("delay") > LATE_THRESHOLD_DAYS).alias("late_records"),
                F.max("delay").alias("longest_delay"),
            )
        )
        report_table.write(
            stats_df.unionByName(
                report_table.read().join(batch_dates_df, "delivery_date", "left_anti")
            )
        )
        merge_recent_loads(
            log_table, batch_id + 1, lambda df: df.repartitionByRange(*VERSION_COLUMNS)
        )
