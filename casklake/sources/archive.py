"""Restore source files from archive tables.

Spark writes the files in parallel to shared scratch space, where the file readers pick them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casklake.sources.scratch import scratch_path


def restore_lines(archive: DataFrame) -> str:
    """Write every archived ``line`` to text files and return the output directory.

    Each line is an independent record, so lines are not regrouped into their original files.
    """
    output_dir = scratch_path(archive.sparkSession, "lines")
    archive.select("line").write.text(output_dir)
    return output_dir


def restore_files(archive: DataFrame) -> str:
    """Write each archived ``content`` value to a separate file and return the output directory."""
    output_dir = scratch_path(archive.sparkSession, "files")
    archive.select("content").write.option("maxRecordsPerFile", 1).text(output_dir)
    return output_dir
