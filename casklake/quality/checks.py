"""Data quality checks for the star schema. Each result is a row: ``table_name, check_name, observed, passed``."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import sum_amounts, sum_units
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.plans.star import with_month
from casklake.schemas import DIMENSIONS, FACT, MONTH_COLUMNS
from casklake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Not-null checks for each table, as a mapping of check name to column.
NOT_NULL_CHECKS = {FACT: {"invoice_not_null": "invoice_number"}}


class QualityError(Exception):
    """Raised when a quality check fails in strict mode."""


def check_table(
    table_name: str, df: DataFrame, not_null: Mapping[str, str] | None = None
) -> DataFrame:
    """Check in a single pass that the table is not empty and the ``not_null`` columns contain no nulls."""
    results = [_build_check_result("not_empty", F.count("*"), F.count("*") > 0)]
    for check_name, column in (not_null or {}).items():
        null_count = F.count_if(F.isnull(column))
        results.append(_build_check_result(check_name, null_count, null_count == 0))
    return _build_report(table_name, df, results)


def check_tables(
    tables: Mapping[str, DataFrame],
    not_null: Mapping[str, Mapping[str, str]] = NOT_NULL_CHECKS,
) -> DataFrame:
    """Check that no table is empty and that every fact row has an invoice number."""
    return union_all_by_name(
        check_table(name, df, not_null.get(name)) for name, df in tables.items()
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that every fact row matches exactly one row in each dimension.

    The three results count the fact rows whose foreign key is null, missing from the dimension, or duplicated
    in it. The fact table is pre-aggregated by all five keys in one pass, so a hot key is joined as a single row.
    """
    keys = [tables[name].columns[0] for name in DIMENSIONS]
    grouping_key = F.coalesce(
        *(F.when(F.grouping(key) == 0, key) for key in keys)
    ).alias("counted_by")
    grouped_fact = tables[FACT].groupingSets([[key] for key in keys], *keys)
    line_counts = materialize(
        grouped_fact.agg(grouping_key, F.count("*").alias("lines"))
    )
    reports = []
    for name, key in zip(DIMENSIONS, keys):
        fact_counts = line_counts.filter(F.col("counted_by") == key).select(
            key, "lines"
        )
        dim_counts = (
            filter_not_null(tables[name], key)
            .groupBy(key)
            .agg(F.count("*").alias("versions"))
        )
        violations = {
            "fact_key_not_null": F.isnull(key),
            "fact_key_found": F.isnotnull(key) & F.isnull("versions"),
            "fact_key_found_once": F.col("versions") > 1,
        }
        counts = {
            check: sum_units(F.when(condition, F.col("lines")))
            for check, condition in violations.items()
        }
        results = [
            _build_check_result(check, count, count == 0)
            for check, count in counts.items()
        ]
        reports.append(
            _build_report(
                name, fact_counts.join(dim_counts.hint("merge"), key, "left"), results
            )
        )
    return union_all_by_name(reports)


def reconcile_fact(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare monthly row counts and spend between the source sales and the fact table.

    The totals differ when duplicate weather rows fan out the sales of a county-month.
    """
    sides = {"source": sales, "fact": fact}
    totals = union_all_by_name(
        with_month(df)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias(f"{side}_rows"),
            F.sum("sales_usd").alias(f"{side}_spend"),
        )
        for side, df in sides.items()
    )
    comparison = totals.groupBy(*MONTH_COLUMNS).agg(
        *(sum_units(f"{side}_rows").alias(f"{side}_rows") for side in sides),
        *(sum_amounts(f"{side}_spend").alias(f"{side}_spend") for side in sides),
    )
    totals_match = (F.col("source_rows") == F.col("fact_rows")) & (
        F.col("source_spend") == F.col("fact_spend")
    )
    return comparison.withColumn("passed", totals_match)


def enforce_checks(report: DataFrame, strict: bool) -> None:
    """Log the failed checks in a report, and raise :class:`QualityError` if any failed and ``strict`` is set."""
    failures = sorted(
        f"{row.table_name} fails {row.check_name} (observed {row.observed})"
        for row in report.filter(~F.col("passed")).collect()
    )
    for failure in failures:
        log.warning(failure)
    if failures and strict:
        raise QualityError("; ".join(failures))


def _build_check_result(check_name: str, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        observed.alias("observed"),
        passed.alias("passed"),
    )


def _build_report(table_name: str, df: DataFrame, results: list[Column]) -> DataFrame:
    return df.agg(F.array(*results).alias("results")).select(
        F.lit(table_name).alias("table_name"), F.inline("results")
    )
