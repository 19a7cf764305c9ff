"""Incremental refresh of the dashboard's daily county totals, without re-aggregating the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import sum_amounts, sum_units
from casklake.maintenance.compaction import merge_recent_loads
from casklake.maintenance.deliveries import LINE_COLUMNS, LineLedger
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.joins import join_lookup, filter_by_keys
from casklake.sources.scratch import materialize, release
from casklake.sources.versioned_table import VersionedTable


def aggregate_daily_county_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count, distinct stores, bottles and spend by date and county number."""
    return (
        filter_not_null(lines, "sales_date")
        .groupBy("sales_date", "county_number")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("store_number").alias("store_count"),
            sum_units("bottles_sold").alias("total_bottles"),
            sum_amounts("sales_usd").alias("total_spend"),
        )
    )


class DailyDashboard:
    """Materialized totals over an immutable sales ``history`` and all subsequent deliveries.

    The history is neither copied nor rewritten. Delivered lines go to a ledger under ``root``, and a small
    tombstone table alongside it lists the historical lines that they supersede.
    """

    def __init__(self, root: str, history: DataFrame):
        spark = history.sparkSession
        self._history = history.select("invoice_number", *LINE_COLUMNS)
        self._totals = VersionedTable(spark, f"{root}/daily_totals")
        self._hidden = VersionedTable(spark, f"{root}/hidden_lines")
        self._ledger = LineLedger(spark, f"{root}/ledger")

    def read(self) -> DataFrame:
        """Return the totals as of the latest completed refresh."""
        return self._totals.read()

    def start(self) -> None:
        """Initialize the totals table from the history if it does not exist yet."""
        if not self._totals.exists():
            self._totals.write(aggregate_daily_county_totals(self._history), mark=0)

    def refresh(self, deliveries: DataFrame) -> None:
        """Ingest new, late-arriving and corrected lines, and recompute the totals of the affected dates.

        Those dates are re-aggregated from their lines, because a distinct store count cannot be updated incrementally.
        """
        self.start()
        self._ledger.record(deliveries)
        tombstones = self._hide_corrected_lines()
        changes = [
            self._ledger.changes_since(self._totals.mark),
            tombstones.filter(F.col("entry") > self._totals.mark),
        ]
        affected_dates = materialize(
            union_all_by_name(
                lines.select("sales_date") for lines in changes
            ).distinct()
        )

        affected_history = filter_by_keys(self._history, affected_dates, "sales_date")
        active_history = join_lookup(
            affected_history, tombstones, ["invoice_number"], "left_anti"
        )
        recomputed_totals = aggregate_daily_county_totals(
            union_all_by_name(
                [active_history, self._ledger.current_lines(affected_dates)]
            )
        )
        unaffected_totals = self.read().join(affected_dates, "sales_date", "left_anti")
        self._totals.write(
            union_all_by_name([unaffected_totals, recomputed_totals]),
            mark=self._ledger.last_entry,
        )
        release(affected_dates)
        self._ledger.condense()
        merge_recent_loads(
            self._hidden, self._ledger.last_entry, lambda df: df.hint("rebalance")
        )

    def _hide_corrected_lines(self) -> DataFrame:
        """Add tombstones for historical lines that match newly delivered invoice numbers, and return all tombstones."""
        entry = self._ledger.last_entry
        new_invoice_numbers = self._ledger.new_numbers_since(self._hidden.mark or 0)
        superseded_lines = (
            filter_by_keys(self._history, new_invoice_numbers, "invoice_number")
            .select("invoice_number", "sales_date")
            .distinct()
        )
        self._hidden.append(
            superseded_lines.withColumn("entry", F.lit(entry)), mark=entry
        )
        return self._hidden.read()
