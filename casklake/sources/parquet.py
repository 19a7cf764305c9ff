"""Utilities for writing plain Parquet directories."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.operators.frames import row_hash, get_shuffle_partitions
from casklake.operators.skew import repartition_skew_aware
from casklake.sources.location import Location

DEFAULT_ROWS_PER_FILE = 500_000

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_SORTABLE_SCAN_BYTES = 32 * 2**20


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    gather: bool = True,
    sort_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> None:
    """Write a DataFrame to a new Parquet directory, partitioned by ``partition_by``.

    ``gather`` repartitions the data first, so that each task does not write a small file to every partition.
    ``sort_by`` sorts rows within each file to enable data skipping on read.
    """
    if partition_by and gather:
        rows = repartition_skew_aware(rows, partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**write_options).partitionBy(*partition_by).parquet(path)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input partition size so that writes without a shuffle can sort in memory.

    In memory, rows take at least ten times their Parquet size. An existing lower limit is left unchanged.
    """
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_CONF)
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_value.lower()).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") <= _SORTABLE_SCAN_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_CONF, _SORTABLE_SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, original_value)


def repartition_for_write(
    rows: DataFrame, num_files: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that a write without ``gather`` produces ``num_files`` files per sufficiently large partition."""
    if not partition_by:
        return rows.repartition(num_files)
    num_buckets = max(1, get_shuffle_partitions(rows.sparkSession) // num_files)
    task_id = F.pmod(F.xxhash64(*partition_by), num_buckets) * num_files + F.pmod(
        row_hash(rows), num_files
    )
    return (
        rows.withColumn("_task", task_id.cast("int"))
        .repartitionById(num_buckets * num_files, "_task")
        .drop("_task")
    )


def append_missing(rows: DataFrame, path: str) -> None:
    """Append the distinct rows not already stored at ``path``, using null-safe equality on all columns.

    The append is idempotent, so an interrupted run can be retried. New files are staged in a hidden directory and
    then moved into place, because Spark's append mode would also commit files left behind by a killed run.
    """
    spark = rows.sparkSession
    new_rows_df = rows.distinct()
    table_dir = Location(spark, path)
    if table_dir.exists():
        new_rows_df = new_rows_df.subtract(spark.read.schema(rows.schema).parquet(path))
    staging_dir = table_dir / f"_adding-{uuid.uuid4().hex}"
    staging_dir.create_temporary_folder()
    staged_data_dir = staging_dir / "rows"
    new_rows_df.write.parquet(str(staged_data_dir))
    for file_name in staged_data_dir.matching("part-*"):
        (staged_data_dir / file_name).rename_to(table_dir / file_name)
