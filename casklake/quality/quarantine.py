"""Quarantine malformed sales lines so that invalid fields do not silently become nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.parsing import parse_field
from casklake.operators.frames import run_concurrently
from casklake.schemas import SALES, TEXT
from casklake.sources.scratch import materialized
from casklake.sources.text_files import FIELD_COUNT_MISMATCH, has_text, split_line

QUARANTINE_COLUMNS = ("file_name", "line", "reason", "bad_columns")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into typed columns, and populate :data:`QUARANTINE_COLUMNS` for invalid lines.

    The ``reason`` is the first match among ``field_count`` (not exactly 24 fields), ``missing_invoice``
    and ``bad_value``. For ``bad_value``, ``bad_columns`` lists the non-null fields that failed to parse.
    """
    # Expand the fields into separate columns to keep the generated code small enough for the JVM to compile.
    raw_fields = split_line(F.col("line"), [f"{name}_text" for name in SALES.names])
    parsed = (
        lines.filter(has_text(F.col("line")))
        .select("file_name", "line", F.inline(F.array(raw_fields)))
        .withColumns(
            {
                field.name: parse_field(F.col(f"{field.name}_text"), field.dataType)
                for field in SALES
            }
        )
    )
    cast_cols = [field.name for field in SALES if field.dataType != TEXT]
    bad_cols = F.concat_ws(
        ",",
        *(
            F.when(F.isnotnull(f"{name}_text") & F.isnull(name), name)
            for name in cast_cols
        ),
    )
    reason = (
        F.when(F.isnotnull(FIELD_COUNT_MISMATCH), "field_count")
        .when(F.isnull("invoice_number"), "missing_invoice")
        .when(F.col("unfit") != "", "bad_value")
    )
    return (
        parsed.withColumn("unfit", bad_cols)
        .withColumn("reason", reason)
        .select(
            *SALES.names,
            "file_name",
            F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
            "reason",
            F.when(F.col("reason") == "bad_value", F.col("unfit")).alias("bad_columns"),
        )
    )


def quarantine_lines(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as a typed table, quarantine invalid ones with a reason, and return the quarantined rows.

    Neither output path may exist. The text is parsed once into scratch space, which feeds both outputs.
    """
    with materialized(validate_lines(lines)) as validated:
        accepted = validated.filter(F.isnull("reason")).select(*SALES.names)
        rejected = validated.filter(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)
        writes = [
            lambda: accepted.write.parquet(accepted_path),
            lambda: rejected.write.parquet(quarantine_path),
        ]
        run_concurrently(lines.sparkSession, writes)
    return lines.sparkSession.read.schema(rejected.schema).parquet(quarantine_path)
