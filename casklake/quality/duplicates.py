"""Deduplicate sales by invoice number, and quarantine rows with missing or conflicting keys."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from casklake.operators.frames import (
    filter_not_null,
    run_concurrently,
    union_all_by_name,
)
from casklake.operators.joins import fits_broadcast, join_lookup
from casklake.sources.scratch import materialize, materialized, release

_DEDUP_KEYS = ["invoice_number"]
# Writing a row costs as much as several reads, so above this ratio materializing costs more than the scan it saves.
_MAX_DUPLICATE_RATIO = 0.1


def publish_deduplicated_lines(
    sales: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return one row, with its ``copy_count``, for each invoice number whose rows are all identical.

    All other rows are quarantined, duplicates included, with a ``reason`` of ``missing`` or ``conflicting``.
    Conflicts are left unresolved because nothing indicates which version is newer. Neither output path may exist.
    Only the invoice numbers are shuffled, followed by the few rows with duplicate keys.

    When few rows have a duplicate or null key, they are materialized to scratch space in a single scan, then
    compared and quarantined from there.
    """
    spark = sales.sparkSession
    keyed_sales = filter_not_null(sales, *_DEDUP_KEYS)
    duplicate_keys, duplicate_or_null_ratio = _find_duplicate_keys(sales)
    can_broadcast = fits_broadcast(duplicate_keys)
    use_scratch = duplicate_or_null_ratio <= _MAX_DUPLICATE_RATIO
    with (
        materialized(
            _filter_null_or_matching_keys(sales, duplicate_keys, can_broadcast)
        )
        if use_scratch
        else nullcontext(sales)
    ) as source:
        duplicates = (
            filter_not_null(source, *_DEDUP_KEYS)
            if use_scratch
            else join_lookup(
                keyed_sales,
                duplicate_keys,
                _DEDUP_KEYS,
                "left_semi",
                fits=can_broadcast,
            )
        )
        versions = materialize(
            duplicates.groupBy(*sales.columns).agg(F.count("*").alias("copy_count"))
        )
        conflict_keys, _ = _find_duplicate_keys(versions)
        can_broadcast_conflicts = can_broadcast or fits_broadcast(conflict_keys)

        unique_rows = join_lookup(
            keyed_sales, duplicate_keys, _DEDUP_KEYS, "left_anti", fits=can_broadcast
        )
        collapsed_rows = join_lookup(
            versions,
            conflict_keys,
            _DEDUP_KEYS,
            "left_anti",
            fits=can_broadcast_conflicts,
        )
        deduplicated = union_all_by_name(
            [
                unique_rows.withColumn("copy_count", F.lit(1).cast("long")),
                collapsed_rows,
            ]
        )
        reason = F.when(F.isnull(*_DEDUP_KEYS), "missing").otherwise("conflicting")
        quarantined = _filter_null_or_matching_keys(
            source, conflict_keys, can_broadcast_conflicts
        ).withColumn("reason", reason)
        writes = [
            lambda: deduplicated.write.parquet(table_path),
            lambda: quarantined.write.parquet(quarantine_path),
        ]
        run_concurrently(spark, writes)
    release(duplicate_keys, versions, conflict_keys)
    return spark.read.schema(deduplicated.schema).parquet(table_path)


def _find_duplicate_keys(df: DataFrame) -> tuple[DataFrame, float]:
    """Return the duplicate keys and the fraction of rows whose key is duplicated or null."""
    count, metrics = F.col("count"), Observation()
    affected_count = F.when((count > 1) | F.isnull(*_DEDUP_KEYS), count)
    key_counts = (
        df.groupBy(*_DEDUP_KEYS)
        .count()
        .observe(metrics, (F.sum(affected_count) / F.sum(count)).alias("share"))
    )
    duplicate_keys = materialize(
        filter_not_null(key_counts, *_DEDUP_KEYS).filter(count > 1).drop("count")
    )
    return duplicate_keys, metrics.get["share"] or 0.0


def _filter_null_or_matching_keys(
    df: DataFrame, keys: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the rows whose key is null or in ``keys``, using a single scan. ``keys`` must be distinct."""
    flagged = join_lookup(
        df,
        keys.withColumn("_listed", F.lit(True)),
        _DEDUP_KEYS,
        "left",
        fits=can_broadcast,
    )
    return flagged.filter(F.isnull(*_DEDUP_KEYS) | F.col("_listed")).drop("_listed")
