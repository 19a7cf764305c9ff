"""Read metadata from Parquet footers. This takes one small read per file, regardless of row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

_MAX_OPEN_FILES = 16


def row_counts(spark: SparkSession, paths: Iterable[str]) -> list[int]:
    """Return the number of rows in each file."""
    return _read_footers(spark, paths, lambda reader: reader.getRecordCount())


def read_string_bounds(
    spark: SparkSession, paths: Iterable[str], column: str
) -> list[list[bytes] | None]:
    """Return each file's min and max for a string column as UTF-8 bytes, or an empty list if it has no values.

    The result is None for a file without min/max statistics, which happens with very long values.
    """

    def extract_bounds(reader: Any) -> list[bytes] | None:
        row_groups, bounds = reader.getRowGroups(), []
        for row_group in map(row_groups.get, range(row_groups.size())):
            chunk = next(
                chunk
                for chunk in row_group.getColumns()
                if chunk.getPath().toDotString() == column
            )
            statistics = chunk.getStatistics()
            if statistics.hasNonNullValue():
                bounds += [
                    bytes(statistics.getMinBytes()),
                    bytes(statistics.getMaxBytes()),
                ]
            elif statistics.getNumNulls() != row_group.getRowCount():
                return None
        return [min(bounds), max(bounds)] if bounds else []

    return _read_footers(spark, paths, extract_bounds)


def _read_footers(
    spark: SparkSession, paths: Iterable[str], extract: Callable[[Any], Any]
) -> list:
    """Open the files in a thread pool using the session's Hadoop config, and apply ``extract`` to each reader."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    parquet = spark._jvm.org.apache.parquet
    to_input_file = parquet.hadoop.util.HadoopInputFile.fromPath
    open_reader = parquet.hadoop.ParquetFileReader.open
    options_builder = parquet.HadoopReadOptions.builder

    def read_footer(path: str) -> Any:
        hadoop_path = to_path(path)
        reader = open_reader(
            to_input_file(hadoop_path, hadoop_conf),
            options_builder(hadoop_conf, hadoop_path).build(),
        )
        try:
            return extract(reader)
        finally:
            reader.close()

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_footer, paths))
