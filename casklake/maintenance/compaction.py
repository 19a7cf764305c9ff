"""Small-file compaction. Each compaction commits one new version, so an interruption cannot lose or duplicate rows."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.operators.frames import create_small_df
from casklake.sources.parquet import DEFAULT_ROWS_PER_FILE, short_scans
from casklake.sources.versioned_table import VersionedTable, load_of, parse_partition

log = logging.getLogger(__name__)

_LOADS_PER_TIER = 4


def compact(table: VersionedTable, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Merge the small files of every partition that has more files than needed, then vacuum the retired files.

    Full files and already compact partitions are skipped. A partition's small files are concatenated and split
    every ``rows_per_file`` rows. Each output file has its own task, so per-task sort size does not grow with the table.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    row_counts = table.row_counts()
    files_by_partition = defaultdict(list)
    for file in table.files():
        files_by_partition[parse_partition(file)].append(file)

    offsets, n_output_files = {}, 0
    for files in files_by_partition.values():
        if len(files) > max(
            1, math.ceil(sum(row_counts[file] for file in files) / rows_per_file)
        ):
            small_files = [file for file in files if row_counts[file] < rows_per_file]
            offsets.update(
                zip(
                    small_files,
                    accumulate(
                        (row_counts[file] for file in small_files),
                        initial=n_output_files * rows_per_file,
                    ),
                )
            )
            n_output_files += max(
                1,
                math.ceil(
                    sum(row_counts[file] for file in small_files) / rows_per_file
                ),
            )
    if offsets:
        # Small enough to broadcast: one row per file, like the table's manifest.
        offsets_df = F.broadcast(
            create_small_df(table.spark, offsets.items(), "_file string, _offset long")
        )
        output_file_id = (
            F.floor((F.col("_offset") + F.col("_row")) / rows_per_file)
            .cast("int")
            .alias("_new_file")
        )
        rows = (
            table.read_files(offsets)
            .join(offsets_df, "_file")
            .select(*table.schema.names, output_file_id)
        )
        repartitioned = rows.repartitionById(n_output_files, "_new_file")
        with short_scans(table.spark):
            table.append(
                repartitioned,
                replacing=offsets,
                gather=False,
                rows_per_file=rows_per_file,
            )
    table.free_retired()
    log.info("Compacted %d files of %s", len(offsets), table.path)


def merge_recent_loads(
    table: VersionedTable, n_appends: int, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Run tiered compaction on a log table after ``n_appends`` appends: four loads of one tier merge into one.

    Both the number of loads and the write amplification then grow logarithmically with the number of appends.
    ``merge_fn`` aggregates and repartitions their rows. The old files are vacuumed, so they must have no active readers.
    """
    max_loads = sum(
        n_appends // _LOADS_PER_TIER**tier % _LOADS_PER_TIER
        for tier in range(n_appends.bit_length())
    )
    loads = sorted(set(map(load_of, table.files())))
    if len(loads) > max_loads > 0:
        files = [
            file for file in table.files() if load_of(file) >= loads[max_loads - 1]
        ]
        merged = merge_fn(table.read_files(files).select(*table.schema.names))
        table.append(merged, replacing=files)
        table.free_retired()
