"""Exactly-once streaming ingestion of sales files into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casklake.plans import cleansing, star
from casklake.schemas import MONTH_COLUMNS
from casklake.streaming.triggers import with_trigger


class FactLoad:
    """Loads a Parquet fact table under ``root`` from a stream of typed sales lines and a static weather table.

    Spark's file source tracks processed files, and its file sink tracks committed files.
    Together they ensure that a restart reads only new files, without losing or duplicating rows.
    With ``by_month``, the table is partitioned by year and month.
    """

    def __init__(
        self, root: str, sales: DataFrame, weather: DataFrame, by_month: bool = False
    ):
        self._root = root
        self._partition_by = MONTH_COLUMNS if by_month else []
        self._fact = (star.monthly_fact if by_month else star.sales_fact)(
            cleansing.cleanse_sales(sales), weather
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval`` or, by default, processes the available data and stops."""
        writer = self._fact.writeStream.format("parquet").option(
            "checkpointLocation", f"{self._root}/progress"
        )
        return with_trigger(writer.partitionBy(*self._partition_by), interval).start(
            f"{self._root}/table"
        )

    def read(self) -> DataFrame:
        """Read the committed rows of the fact table."""
        return self._fact.sparkSession.read.schema(self._fact.schema).parquet(
            f"{self._root}/table"
        )
