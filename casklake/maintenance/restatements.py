"""Restatements of previously reported monthly totals, by delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.numbers import sum_amounts
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.joins import filter_by_keys
from casklake.operators.ranking import first_per_group
from casklake.schemas import TOTAL


def compute_restatements(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the before, after and new line counts and spend for each delivery and sales month it changes.

    A line is new if no earlier line had its invoice number; ``corrected_spend`` is the remaining change in spend.
    Undated lines are grouped under a null month. To avoid a snapshot per delivery, each version of a line emits a
    positive delta when delivered and a negative delta when superseded. Totals are running sums of those deltas.
    """
    month = F.trunc("sales_date", "month").alias("month_start")
    metrics = [F.count("*").alias("lines"), F.sum("sales_usd").alias("spend")]
    valid_records = filter_not_null(deliveries, "invoice_number")
    deduplicated = first_per_group(
        valid_records, ["invoice_number", "delivery_date"], [F.desc("record_id")]
    )
    delivered = deduplicated.groupBy("invoice_number", "delivery_date", month).agg(
        *metrics
    )
    originals = (
        filter_by_keys(history, valid_records, "invoice_number")
        .groupBy("invoice_number", month)
        .agg(*metrics)
    )

    # History rows have a null delivery date, so they sort first. An invoice has at most one row per month and delivery.
    oldest_first = Window.partitionBy("invoice_number").orderBy("delivery_date")
    newest_first = Window.partitionBy("invoice_number").orderBy(F.desc("delivery_date"))
    superseded_on = F.min("delivery_date").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = union_all_by_name([delivered, originals]).withColumns(
        {
            "is_first": F.row_number().over(oldest_first) == 1,
            "displaced_on": superseded_on,
        }
    )

    def build_delta(date_col: str, sign: int, is_new: Column) -> Column:
        signed_metrics = [
            (F.col(name) if sign > 0 else -F.col(name)).alias(name)
            for name in ("lines", "spend")
        ]
        return F.struct(
            F.col(date_col).alias("delivery_date"),
            *signed_metrics,
            is_new.alias("is_new"),
        )

    delta_pair = F.array(
        build_delta("delivery_date", 1, F.col("is_first")),
        build_delta("displaced_on", -1, F.lit(False)),
    )
    deltas = filter_not_null(
        versions.select("month_start", F.inline(delta_pair)), "delivery_date"
    )
    return _compute_running_totals(
        union_all_by_name([deltas, history.groupBy(month).agg(*metrics)])
    )


def _compute_running_totals(deltas: DataFrame) -> DataFrame:
    """Accumulate each month's ``lines`` and ``spend`` deltas. Rows with a null delivery date are opening balances."""
    lines, spend = F.col("lines"), F.col("spend")
    net_deltas = deltas.groupBy("delivery_date", "month_start").agg(
        F.sum(lines).alias("lines"),
        sum_amounts(spend).alias("spend"),
        F.count_if("is_new").alias("new_lines"),
        sum_amounts(F.when(F.col("is_new"), spend)).alias("new_spend"),
    )
    window = Window.partitionBy("month_start").orderBy("delivery_date")
    totals = net_deltas.withColumns(
        {
            "lines_after": F.sum(lines).over(window),
            "spend_after": F.sum(spend).over(window),
        }
    )
    return filter_not_null(
        totals.filter((lines != 0) | (spend != 0)), "delivery_date"
    ).select(
        "delivery_date",
        "month_start",
        (F.col("lines_after") - lines).alias("lines_before"),
        "lines_after",
        "new_lines",
        (F.col("spend_after") - spend).cast(TOTAL).alias("spend_before"),
        F.col("spend_after").cast(TOTAL),
        "new_spend",
        (spend - F.col("new_spend")).cast(TOTAL).alias("corrected_spend"),
    )
