"""Deduplication of delivered invoice lines, and a change log of their latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.maintenance.compaction import merge_recent_loads
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.joins import filter_by_keys
from casklake.operators.ranking import first_per_group
from casklake.schemas import VERSION_COLUMNS
from casklake.sources.versioned_table import VersionedTable

# The invoice line columns needed to maintain the running totals.
LINE_COLUMNS = [
    "sales_date",
    "county_number",
    "store_number",
    "bottles_sold",
    "sales_usd",
]


def get_latest_records(deliveries: DataFrame) -> DataFrame:
    """Return the latest record for each invoice number. Records with a null invoice number are dropped."""
    newest_first = [F.desc(name) for name in VERSION_COLUMNS]
    return first_per_group(
        filter_not_null(deliveries, "invoice_number"), ["invoice_number"], newest_first
    )


class LineLedger:
    """A change log of the latest version of each invoice line, stored in files sorted by invoice number.

    Each row holds the new version (``line``), the previous one (``displaced``) and an increasing ``entry`` number.
    Downstream aggregates checkpoint the last entry they processed and resume from there. Duplicate and stale
    records are ignored, so every step is idempotent and can be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    @property
    def last_entry(self) -> int:
        return self._table.mark or 0

    def record(self, deliveries: DataFrame) -> None:
        """Append one entry with the lines that the deliveries insert or update."""
        line = F.struct(*VERSION_COLUMNS, *LINE_COLUMNS).alias("line")
        incoming = filter_not_null(deliveries, "invoice_number").select(
            "invoice_number", line
        )
        changes = (
            union_all_by_name(
                [
                    incoming,
                    self._rivals(incoming).withColumn("displaced", F.col("line")),
                ]
            )
            .groupBy("invoice_number")
            .agg(F.max("line").alias("line"), F.max("displaced").alias("displaced"))
            .filter(~F.col("line").eqNullSafe(F.col("displaced")))
            .withColumn("entry", F.lit(self.last_entry + 1))
        )
        self._table.create_if_missing(changes.schema, sort_by=["invoice_number"])
        self._table.append(changes, mark=self.last_entry + 1)

    def condense(self) -> None:
        """Compact recent entries into one row per invoice number. Call only after all consumers have caught up."""

        def compute_net_changes(df: DataFrame) -> DataFrame:
            latest_line = F.max("line").alias("line")
            first_displaced = F.min_by("displaced", "entry").alias("displaced")
            by_invoice = df.repartitionByRange("invoice_number").groupBy(
                "invoice_number"
            )
            return by_invoice.agg(
                latest_line, first_displaced, F.max("entry").alias("entry")
            )

        merge_recent_loads(self._table, self.last_entry, compute_net_changes)

    def changes_since(self, entry: int) -> DataFrame:
        """Return the line versions added (``sign`` 1) and retracted (``sign`` -1) after ``entry``."""
        changes = self._since(entry)
        return union_all_by_name(
            filter_not_null(changes, f"{struct_col}.record_id").select(
                "invoice_number", F.lit(sign).alias("sign"), f"{struct_col}.*"
            )
            for struct_col, sign in (("line", 1), ("displaced", -1))
        )

    def new_numbers_since(self, entry: int) -> DataFrame:
        """Return the distinct invoice numbers that were first delivered after ``entry``."""
        return (
            self._since(entry)
            .filter(F.isnull("displaced.record_id"))
            .select("invoice_number")
        )

    def current_lines(self, dates: DataFrame) -> DataFrame:
        """Return the current line versions whose ``sales_date`` is in ``dates``."""
        changes = filter_by_keys(self.changes_since(0), dates, "sales_date")
        balances = changes.groupBy("invoice_number", *LINE_COLUMNS).agg(
            F.sum("sign").alias("balance")
        )
        return balances.filter(F.col("balance") > 0).drop("balance")

    def _since(self, entry: int) -> DataFrame:
        return self._table.read().filter(F.col("entry") > entry)

    def _rivals(self, incoming: DataFrame) -> DataFrame:
        """Return the stored versions that share an invoice number with an incoming record."""
        if not self._table.exists():
            return incoming.limit(0)
        return filter_by_keys(
            self._table.read().select(*incoming.columns), incoming, "invoice_number"
        )
