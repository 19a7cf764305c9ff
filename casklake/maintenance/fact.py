"""Incremental fact table maintenance: weekly upserts, temperature backfills and compaction.

An updatable fact table is partitioned by month, with each file sorted by invoice number, and an update rewrites
only the files that contain changed rows. File size is bounded, so the cost of a correction does not grow with the
partition. Each update commits one new version, so an interrupted run leaves the table unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import sum_amounts, sum_units
from casklake.maintenance import compaction
from casklake.maintenance.deliveries import get_latest_records
from casklake.operators.frames import (
    filter_not_null,
    run_concurrently,
    create_small_df,
    union_all_by_name,
)
from casklake.operators.joins import (
    fits_broadcast,
    join_lookup,
    push_down_key_filter,
    within_bounds,
)
from casklake.operators.skew import KeyDistribution, repartition_skew_aware
from casklake.plans import star
from casklake.quality.spellings import cleanse_with_rules
from casklake.schemas import COUNTY_MONTH_COLUMNS, MONTH_COLUMNS, VERSION_COLUMNS
from casklake.sources.parquet import DEFAULT_ROWS_PER_FILE, append_missing, short_scans
from casklake.sources.scratch import materialize, materialized, release
from casklake.sources.versioned_table import VersionedTable, parse_partition

log = logging.getLogger(__name__)


def initialize_fact(fact: VersionedTable, sales: DataFrame, weather: DataFrame) -> None:
    """Write the initial fact table if it does not exist yet."""
    if not fact.exists():
        rows = star.updatable_fact(sales, weather)
        with short_scans(fact.spark):
            fact.write(
                rows,
                MONTH_COLUMNS,
                sort_by=["invoice_number"],
                rows_per_file=DEFAULT_ROWS_PER_FILE,
            )


def merge_deliveries(
    fact: VersionedTable,
    deliveries: DataFrame,
    weather: DataFrame,
    quarantine_path: str,
    rules: DataFrame | None = None,
) -> None:
    """Upsert delivered records by invoice number, and write those without one to ``quarantine_path``.

    The latest record for an invoice number replaces all its existing rows, in any month partition. A record that
    is no newer than the stored one is ignored, so the merge is idempotent and deliveries may arrive in any order.
    """
    _, incoming = run_concurrently(
        fact.spark,
        [
            lambda: append_missing(
                deliveries.filter(F.isnull("invoice_number")), quarantine_path
            ),
            lambda: materialize(
                star.updatable_fact(
                    cleanse_with_rules(get_latest_records(deliveries), rules), weather
                )
            ),
        ],
    )
    with materialized(_find_existing_invoice_numbers(fact, incoming)) as existing_keys:
        corrected_keys = existing_keys.filter("corrected")
        stale_keys = existing_keys.filter(~F.col("corrected"))
        matches = existing_keys.select("_file", "corrected").distinct().collect()
        files_to_rewrite = [file for file, is_corrected in matches if is_corrected]
        unchanged_rows = join_lookup(
            fact.read_files(files_to_rewrite).select(*incoming.columns),
            corrected_keys,
            ["invoice_number"],
            "left_anti",
        )
        has_stale_keys = not all(match.corrected for match in matches)
        upserts = (
            join_lookup(incoming, stale_keys, ["invoice_number"], "left_anti")
            if has_stale_keys
            else incoming
        )
        with short_scans(fact.spark):
            rows = _by_month(
                unchanged_rows, upserts, _get_file_row_counts(fact, files_to_rewrite)
            )
            fact.append(
                rows,
                replacing=files_to_rewrite,
                gather=False,
                rows_per_file=DEFAULT_ROWS_PER_FILE,
            )
    release(incoming)
    log.info(
        "Merged deliveries into %s, rewriting %d files",
        fact.path,
        len(files_to_rewrite),
    )


def backfill_temperatures(fact: VersionedTable, measured: DataFrame) -> None:
    """Overwrite the temperature readings of sales in each county-month present in ``measured``.

    Incomplete weather rows are ignored. Sales are read only from the fact table, so earlier merges are preserved.
    """
    readings = materialize(
        star.get_numbered_readings(
            filter_not_null(measured, "county", "year", "month", "climate_temp")
        )
    )
    months = fact.partitions_of(readings)
    new_readings = readings.withColumnsRenamed(
        {"climate_temp": "new_temp", "reading_number": "new_number"}
    )
    rows = (
        join_lookup(fact.read(months), new_readings, COUNTY_MONTH_COLUMNS, "left")
        .filter(F.isnull("new_number") | _is_first_row_of_sale())
        .withColumn("climate_temp", F.coalesce("new_temp", "climate_temp"))
        .withColumn("reading_number", F.coalesce("new_number", "reading_number"))
    )
    with short_scans(fact.spark):
        fact.append(
            rows, replacing=fact.files(months), rows_per_file=DEFAULT_ROWS_PER_FILE
        )
    release(readings)
    log.info("Put the readings of %d months into %s", len(months), fact.path)


def compact_fact(
    fact: VersionedTable, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Run :func:`~casklake.maintenance.compaction.compact` on the fact table and report on each non-empty month.

    ``stored_rows``, ``files_before`` and ``files_after`` cover all files in storage, including retired ones.
    If ``stored_rows`` exceeds ``row_count``, files from earlier runs are waiting for a retention job to delete them.
    """

    def create_files_df(files: list[str], flag_col: str) -> DataFrame:
        months = map(_parse_partition_month, files)
        return create_small_df(
            fact.spark, months, "sales_year int, sales_month int"
        ).withColumn(flag_col, F.lit(1))

    files_before = fact.files() + fact.retired_files()
    compaction.compact(fact, rows_per_file)
    retired_files = fact.retired_files()
    tagged_dfs = [
        fact.read().withColumn("live", F.lit(True)),
        fact.read_files(retired_files).withColumn("live", F.lit(False)),
    ]
    report = (
        union_all_by_name(
            [
                *tagged_dfs,
                create_files_df(files_before, "before"),
                create_files_df(fact.files() + retired_files, "after"),
            ]
        )
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count_if("live").alias("row_count"),
            sum_units(F.when(F.col("live"), F.col("bottles_sold"))).alias(
                "total_bottles"
            ),
            sum_amounts(F.when(F.col("live"), F.col("sales_usd"))).alias("total_spend"),
            F.count("live").alias("stored_rows"),
            F.count("before").alias("files_before"),
            F.count("after").alias("files_after"),
        )
    )
    return report.filter(F.col("row_count") > 0)


def _parse_partition_month(file: str) -> list[int | None]:
    return [value and int(value) for value in parse_partition(file)]


def _get_file_row_counts(fact: VersionedTable, files: list[str]) -> DataFrame:
    """Return each file's month, parsed from its path, and its row ``count``, read from its footer."""
    row_counts = (
        [*_parse_partition_month(file), count]
        for file, count in fact.row_counts(files).items()
    )
    return create_small_df(
        fact.spark, row_counts, "sales_year int, sales_month int, count long"
    )


def _by_month(kept: DataFrame, accepted: DataFrame, kept_files: DataFrame) -> DataFrame:
    """Union the unchanged (``kept``) and upserted (``accepted``) rows, partitioned by month for writing.

    Unchanged rows from large files are already partitioned by month, so they skip the shuffle.
    """
    if KeyDistribution(kept, MONTH_COLUMNS, kept_files).in_large_pieces:
        return union_all_by_name(
            [kept, repartition_skew_aware(accepted, MONTH_COLUMNS)]
        )
    return repartition_skew_aware(union_all_by_name([kept, accepted]), MONTH_COLUMNS)


def _is_first_row_of_sale() -> Column:
    """Return a predicate that selects one row per sale, since a sale is stored once per temperature reading."""
    return F.coalesce("reading_number", F.lit(1)) == 1


def _find_existing_invoice_numbers(
    fact: VersionedTable, incoming: DataFrame
) -> DataFrame:
    """Return the incoming invoice numbers that already exist, their files, and whether each is being ``corrected``.

    This is the only step that scans all files. It reads just the invoice number and version columns, and uses
    predicate pushdown to skip data outside the incoming keys. If the incoming keys are too large to broadcast, those
    outside the stored key range are dropped first: they must be new, and if the rest can be broadcast, the stored
    keys need no shuffle.
    """
    existing_rows = fact.read_files(fact.files())
    version_cols = [F.col(name).alias(f"offered_{name}") for name in VERSION_COLUMNS]
    incoming_keys = incoming.filter(_is_first_row_of_sale()).select(
        "invoice_number", *version_cols
    )
    can_broadcast = fits_broadcast(incoming_keys)
    if not can_broadcast:
        incoming_keys = within_bounds(
            incoming_keys, fact.bounding_values("invoice_number"), "invoice_number"
        )
        can_broadcast = fits_broadcast(incoming_keys)
    matches = join_lookup(
        push_down_key_filter(existing_rows, incoming_keys, "invoice_number"),
        incoming_keys,
        ["invoice_number"],
        fits=can_broadcast,
    )
    incoming_version = F.struct(
        *(F.col(f"offered_{name}").alias(name) for name in VERSION_COLUMNS)
    )
    is_corrected = F.isnull("record_id") | (
        F.struct(*VERSION_COLUMNS) < incoming_version
    )
    return matches.select(
        "invoice_number", "_file", is_corrected.alias("corrected")
    ).distinct()
