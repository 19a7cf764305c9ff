"""Readers and writers for the CSV and JSON source formats."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casklake.functions.parsing import INFERRED_TYPES, infer_narrowest_type, parse_field
from casklake.operators.frames import union_all_by_name

# RFC 4180 quoting: double quotes enclose a field, and a quote inside it is doubled.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Corrupt record field that :func:`split_line` populates when a line has too few or too many fields.
FIELD_COUNT_MISMATCH = "_miscounted"

# Treat each line as a single CSV field: quoting is disabled and the delimiter is two Unicode noncharacters.
_WHOLE_LINE_OPTIONS = {
    **CSV_DIALECT,
    "sep": "\uffff\ufffe",
    "quote": "",
    "escape": "",
    "emptyValue": "",
}
# Matches a quoted or unquoted field. Possessive quantifiers prevent backtracking, so fields can be any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+'
# Spark's CSV parser fails the job on a line with too many fields. Lines shorter than this cannot exceed the limit.
_MAX_PARSED_FIELDS = 20_000

_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_MAX_OPEN_FILES = 16


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of string columns with the given names."""
    return StructType([StructField(name, StringType()) for name in names])


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``. Missing columns and invalid values become null."""
    existing_columns = set(df.columns)

    def get_column_or_null(name: str) -> Column:
        return F.col(name) if name in existing_columns else F.lit(None).cast("string")

    return df.select(
        *(
            parse_field(get_column_or_null(f.name), f.dataType).alias(f.name)
            for f in schema
        )
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read CSV files with a fixed schema, matching columns by position and parsing dates as day-first.

    Every non-blank line produces a row: missing, empty and invalid fields become null, and any number of
    extra fields is ignored. With ``header``, the first line of each file is skipped.
    """
    return parse_lines(
        _read_lines_without_header(spark, path) if header else spark.read.text(path),
        schema,
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines in the ``value`` column of a batch or streaming DataFrame, as in :func:`read_typed_csv`."""
    return cast_to_schema(_split_lines(lines_df, schema.names), schema)


def read_headered_csv(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or directory into one DataFrame, aligning columns by exact header name.

    Spark's reader would apply one header to all files by position. Instead, files are grouped by
    header, each group is scanned separately, and missing columns are filled with null.
    ``column_mapping`` selects and renames columns. Values remain strings unless ``infer_types`` is set, which
    costs an extra pass over the files for :func:`with_inferred_types`.
    """
    file_groups = sorted(_group_files_by_header(spark, path).items())
    output_names = column_mapping or {
        name: name for header, _ in file_groups for name in header
    }
    # Use positional aliases until the end, because header names may repeat, contain dots or differ only in case.
    aliases = {name: f"_{i}" for i, name in enumerate(output_names)}
    dfs = [
        spark.range(0).select(
            *(F.lit(None).cast("string").alias(alias) for alias in aliases.values())
        )
    ]
    for header, files in file_groups:
        fields_df = _split_lines(
            _read_lines_without_header(spark, files),
            [f"_{i}" for i in range(len(header))],
        )
        projection = [
            fields_df[header.index(name)].alias(alias)
            for name, alias in aliases.items()
            if name in header
        ]
        dfs.append(fields_df.select(*projection))
    raw_df = union_all_by_name(dfs).toDF(*output_names.values())
    return with_inferred_types(raw_df) if infer_types else raw_df


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest of int, bigint and double that fits all its values.

    Types are inferred in one pass over all rows. Non-numeric columns and columns with no values remain strings.
    """
    if not df.columns:
        return df
    aliased_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    type_indices_df = aliased_df.select(
        *(infer_narrowest_type(F.col(name)).alias(name) for name in aliased_df.columns)
    )
    max_type_indices = type_indices_df.agg(*map(F.max, type_indices_df.columns)).first()
    types = [
        StringType() if index is None else INFERRED_TYPES[index]
        for index in max_type_indices
    ]
    return cast_to_schema(
        aliased_df, StructType(list(map(StructField, aliased_df.columns, types)))
    ).toDF(*df.columns)


def _read_lines_without_header(
    spark: SparkSession, paths: str | list[str]
) -> DataFrame:
    """Read each data line as a single CSV field, since only the CSV reader can skip headers."""
    return (
        spark.read.schema("value string")
        .options(header=True, **_WHOLE_LINE_OPTIONS)
        .csv(paths)
    )


def _split_lines(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    line = F.col("value")
    return (
        lines_df.filter(has_text(line))
        .select(F.inline(F.array(split_line(line, names))))
        .drop(FIELD_COUNT_MISMATCH)
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by CSV header, skipping empty and blank files."""
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    files_by_header = defaultdict(list)
    for file, header in zip(paths, _read_first_lines(spark, paths)):
        if header is not None:
            escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", file)
            files_by_header[tuple(next(csv.reader([header])))].append(escaped_path)
    return files_by_header


def _read_first_lines(spark: SparkSession, paths: Iterable[str]) -> list[str | None]:
    """Read each file's first non-blank line in a bounded thread pool, since a Spark scan cannot stop at that line."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = jvm.org.apache.hadoop.fs.Path
    stream_reader_cls = jvm.java.io.InputStreamReader
    buffered_reader_cls = jvm.java.io.BufferedReader
    open_decompressed = (
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(file: str) -> str | None:
        path = path_cls(file)
        # Skip zero-byte files as Spark does; a decompressor would treat them as corrupt.
        if not path.getFileSystem(hadoop_conf).getFileStatus(path).getLen():
            return None
        with closing(
            buffered_reader_cls(
                stream_reader_cls(open_decompressed(hadoop_conf, path), "UTF-8")
            )
        ) as reader:
            lines = iter(reader.readLine, None)
            first_line = next(lines, "").removeprefix("\ufeff")
            return next(
                (
                    line
                    for line in chain([first_line], lines)
                    if re.search(_NON_BLANK_PATTERN, line)
                ),
                None,
            )

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_first_line, paths))


def write_headered_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, preserving whitespace and quotes."""
    df.write.options(header=True, **CSV_DIALECT).csv(path)


def write_lines(lines_df: DataFrame, path: str, header: str) -> None:
    """Write a single-column DataFrame to a new directory as raw lines, starting each file with ``header``."""
    lines_df.toDF(header).write.options(header=True, **_WHOLE_LINE_OPTIONS).csv(path)


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON array files into one row per object, skipping any file that is not a single valid array.

    If no schema is given, it is inferred in an extra pass.
    """
    strict_options = {"allowSingleQuotes": False, "allowNonNumericNumbers": False}
    reader = spark.read.options(multiLine=True, mode="DROPMALFORMED", **strict_options)
    records_df = reader.json(path, schema=schema).withColumn(
        "_file", F.col("_metadata.file_path")
    )
    return records_df.join(
        _find_invalid_json_array_files(spark, path), "_file", "left_anti"
    ).drop("_file")


def _find_invalid_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Find files that are not a single JSON array. Spark would read their first value and silently drop the rest."""
    content = F.ltrim("value", F.lit("\ufeff"))
    wrapped_json = F.concat(F.lit('{"array":'), content, F.lit(',"ends":true}'))
    is_invalid = (
        F.json_array_length(content).isNull()
        | F.get_json_object(wrapped_json, "$.ends").isNull()
    )
    return (
        spark.read.text(path, wholetext=True)
        .filter(is_invalid)
        .select(F.col("_metadata.file_path").alias("_file"))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into one row per ``line``, with the source ``file_name``."""
    lines_df = spark.read.text(path)
    escaped_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return lines_df.select(
        F.url_decode(escaped_name).alias("file_name"), F.col("value").alias("line")
    )


def has_text(line: Column) -> Column:
    """Check whether a line contains anything besides the whitespace and control characters that CSV readers skip."""
    return line.rlike(_NON_BLANK_PATTERN)


def split_line(line: Column, names: Sequence[str]) -> Column:
    """Split a CSV line of any width into a struct of string fields, plus the :data:`FIELD_COUNT_MISMATCH` marker.

    Very long lines are first truncated after one extra field, which is enough to set the marker.
    """
    leading_fields = F.regexp_extract(
        line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(names)}}}+", 0
    )
    truncated_line = F.when(F.octet_length(line) < _MAX_PARSED_FIELDS, line).otherwise(
        leading_fields
    )
    options = {
        "columnNameOfCorruptRecord": FIELD_COUNT_MISMATCH,
        "maxColumns": str(_MAX_PARSED_FIELDS + len(names)),
    }
    return F.from_csv(
        truncated_line,
        text_schema([*names, FIELD_COUNT_MISMATCH]).toDDL(),
        CSV_DIALECT | options,
    )
