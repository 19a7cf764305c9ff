"""The published star schema: six Parquet tables, each in its own directory under one root.

::

    <root>/items/part-00000.parquet     plain Parquet, readable by any tool
    <root>/items/_COMPLETE.json         completion marker, written last: run number and table schema
    <root>/_runs/000001.json            run manifest: the tables the run planned to write
    <root>/_replaced/000002/items       backup of a table that the run replaced; never deleted

Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casklake.operators.frames import run_concurrently, union_all_by_name
from casklake.schemas import (
    DIMENSIONS,
    FACT,
    LAKE_TABLES,
    LINEAGE_COLUMNS,
    MONTH_COLUMNS,
)
from casklake.sources.location import Location
from casklake.sources.parquet import (
    DEFAULT_ROWS_PER_FILE,
    repartition_for_write,
    write_parquet,
)
from casklake.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

# How to handle existing tables: raise an error, replace them, or skip those already complete.
IF_EXISTS_MODES = ("fail", "replace", "resume")

_COMPLETION_MARKER = "_COMPLETE.json"


class Lake:
    """Publishes and reads the tables under ``root``, which may be any path that Spark can write."""

    def __init__(self, spark: SparkSession, root: str):
        if not root.strip("/"):
            raise ValueError("the lake needs a root folder")
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table without its lineage columns. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        marker = self._completion(name)
        if marker is None:
            raise FileNotFoundError(f"{self.path(name)} holds no complete table")
        schema = StructType.fromJson(marker["schema"])
        if _is_updatable(schema):
            return (
                VersionedTable(self.spark, self.path(name))
                .read()
                .drop(*LINEAGE_COLUMNS)
            )
        return self.spark.read.schema(schema).parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables, keyed by name."""
        return {name: self.read(name) for name in LAKE_TABLES}

    def updatable_fact(self) -> VersionedTable:
        """Return the versioned table that backs an updatable fact table."""
        table = VersionedTable(self.spark, self.path(FACT))
        if not table.exists():
            raise ValueError(f"{table.path} was not built as an updatable fact")
        return table

    def register_views(self) -> None:
        """Register each of the six tables as a temporary view of the same name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the six tables."""
        self.register_views()
        return self.spark.sql(query)

    def completed_in_run(self, name: str) -> int | None:
        """Return the number of the run that wrote the table, or None if the table is incomplete."""
        marker = self._completion(name)
        return marker["run"] if marker else None

    def tables_to_write(self, names: Iterable[str], if_exists: str) -> list[str]:
        """Return the names of the tables to write, given the existing tables and the ``if_exists`` mode."""
        if if_exists not in IF_EXISTS_MODES:
            raise ValueError(
                f"if_exists must be one of {IF_EXISTS_MODES}, not {if_exists!r}"
            )
        names = list(names)
        if if_exists == "resume":
            # An interrupted replace can leave a table that is complete but stale.
            last_planned_run = {
                name: run_id
                for run_id, manifest in enumerate(self._runs(), start=1)
                for name in manifest
            }
            return [
                name
                for name in names
                if (self.completed_in_run(name) or 0) < last_planned_run.get(name, 1)
            ]
        existing = [name for name in names if self._location(name).exists()]
        if existing and if_exists == "fail":
            raise FileExistsError(
                f"{self.root} already holds {', '.join(existing)}; ask to replace or resume"
            )
        return names

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        if_exists: str = "fail",
        files: int | Mapping[str, int] | None = None,
    ) -> list[str]:
        """Write the tables concurrently and return the names of those written. Write errors propagate.

        ``files`` sets the output file count, for all tables or per table; by default Spark sizes the files and
        the fact table is not shuffled. A fact table with ``sales_year`` and ``sales_month`` is partitioned by
        them, and the count is then per partition. The output of :func:`casklake.plans.star.updatable_fact`
        is stored as a versioned table.
        """
        pending = self.tables_to_write(tables, if_exists)
        if not pending:
            return []
        run_id = len(self._runs()) + 1
        self._location(f"_runs/{run_id:06d}.json").write_json(pending)
        file_counts = (
            dict.fromkeys(tables, files) if isinstance(files, int) else files or {}
        )
        write_tasks = [
            partial(self._publish, name, tables[name], run_id, file_counts.get(name))
            for name in pending
        ]
        run_concurrently(self.spark, write_tasks)
        return pending

    def progress(self) -> DataFrame:
        """Return each table's row count and the run that completed it."""
        return union_all_by_name(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(self.completed_in_run(name)).alias("completed_in_run"),
                F.count("*").alias("row_count"),
            )
            for name, df in self.tables().items()
        )

    def summary(self) -> DataFrame:
        """Return each table's row count and check status, plus control totals for the fact table."""
        row_count = F.count("*")
        null_invoices = F.count_if(F.isnull("invoice_number"))
        fact_summary = self.read(FACT).agg(
            F.lit(FACT).alias("table_name"),
            row_count.alias("row_count"),
            null_invoices.alias("null_invoices"),
            F.count("climate_temp").alias("rows_with_temperature"),
            F.sum("sales_usd").alias("total_spend"),
            ((row_count > 0) & (null_invoices == 0)).alias("passed"),
        )
        metrics = [row_count.alias("row_count"), (row_count > 0).alias("passed")]
        dim_summaries = [
            self.read(name).agg(F.lit(name).alias("table_name"), *metrics)
            for name in DIMENSIONS
        ]
        return union_all_by_name([fact_summary, *dim_summaries])

    def _publish(
        self, name: str, df: DataFrame, run_id: int, files: int | None
    ) -> None:
        """Write one table. Replacements go to a temporary path, so the old table stays readable until the swap."""
        destination = self._location(name)
        already_exists = destination.exists()
        write_location = (
            self._location(f"_incoming/{run_id:06d}/{name}")
            if already_exists
            else destination
        )
        partition_by = [column for column in MONTH_COLUMNS if column in df.columns]
        if files:
            df = repartition_for_write(df, files, partition_by)
        if _is_updatable(df.schema):
            table = VersionedTable(self.spark, str(write_location))
            rows_per_file = None if files else DEFAULT_ROWS_PER_FILE
            table.write(
                df,
                partition_by,
                sort_by=["invoice_number"],
                gather=not files,
                rows_per_file=rows_per_file,
            )
        else:
            write_parquet(df, str(write_location), partition_by, gather=not files)
        (write_location / _COMPLETION_MARKER).write_json(
            {"run": run_id, "schema": df.schema.jsonValue()}
        )
        if already_exists:
            destination.rename_to(self._location(f"_replaced/{run_id:06d}/{name}"))
            write_location.rename_to(destination)
        log.info("Run %d published %s", run_id, destination)

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.path(name))

    def _completion(self, name: str) -> dict | None:
        marker_file = self._location(f"{name}/{_COMPLETION_MARKER}")
        return marker_file.read_json() if marker_file.exists() else None

    def _runs(self) -> list[list[str]]:
        """Return the table names in each run manifest, oldest run first."""
        runs_dir = self._location("_runs")
        return [
            (runs_dir / filename).read_json()
            for filename in runs_dir.matching("*.json")
        ]


def _is_updatable(schema: StructType) -> bool:
    return set(LINEAGE_COLUMNS) <= set(schema.names)
