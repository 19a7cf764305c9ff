"""Top-k, ranking and running-sum operators that scale to groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casklake.operators.frames import explode_range
from casklake.operators.joins import broadcast_if_small, join_lookup, join_null_safe
from casklake.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank`` column. The limit is applied before the window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank`` column.

    Spark applies the limit before the shuffle as well, so a task sends at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1).drop("rank")


def mode_per_group(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return each group's most frequent non-null value, optionally weighted. Ties go to the smallest value."""
    frequency = F.sum(F.lit(1) if weight is None else weight).alias("_votes")
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(frequency)
    )
    return first_per_group(counts, group_by, [F.desc("_votes"), value_col]).drop(
        "_votes"
    )


def with_running_sums(
    df: DataFrame,
    exprs: Mapping[str, Column],
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums of the non-null ``exprs``. ``order_by`` must have no ties within a group.

    Each expression adds two columns: ``<name>``, the sum up to and including the current row, and
    ``final_<name>``, the group total. Summing a literal 1 gives row numbers.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, each
    partition is summed independently, and only the partition subtotals are combined.
    """
    ordered = df.withColumns(dict(exprs)).repartitionByRange(*group_by, *order_by)
    # Range bounds are resampled on each evaluation, so materialize to keep partition IDs stable.
    partitioned = materialize(ordered.withColumn("_slice", F.spark_partition_id()))
    partition_keys = ["_slice", *group_by]

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in exprs)
    )
    offsets = subtotals.select(
        *partition_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_carried_{name}"
            )
            for name in exprs
        ),
        *(F.sum(name).over(full_window).alias(f"final_{name}") for name in exprs),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(partitioned, offsets, partition_keys)
        .withColumns(
            {
                name: F.col(f"_carried_{name}") + F.sum(name).over(running_window)
                for name in exprs
            }
        )
        .drop("_slice", *(f"_carried_{name}" for name in exprs))
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``."""
    return with_running_sums(df, {output_col: F.lit(1)}, order_by, group_by).drop(
        f"final_{output_col}"
    )


def assign_tied_ranks(
    df: DataFrame, rank_col: str, tie_cols: Sequence[str]
) -> DataFrame:
    """Assign rows that tie on ``tie_cols`` their minimum rank (standard competition ranking)."""
    min_ranks = df.groupBy(*tie_cols).agg(F.min(rank_col).alias(rank_col))
    return join_null_safe(df.drop(rank_col), min_ranks, tie_cols)


def top_k_unseen(
    rankings: DataFrame, history: DataFrame, chart: str, entry: str, holder: str, k: int
) -> DataFrame:
    """Return the top ``k`` entries of a ranking that each ``holder`` has not seen yet, with a ``rank`` column.

    ``rankings`` gives the entries of each ``chart`` (ranked list) a 1-based ``place``. ``history`` has one row
    per ``holder``, ``chart`` and seen ``entry``. With n entries seen, at least ``k`` of the top n + ``k`` are
    unseen, so only those are candidates. The result is exact, and the cost scales with the size of
    ``history`` instead of the cross product of holders and entries.
    """
    rankings = materialize(rankings)
    group_by = [holder, chart]
    seen = history.select(*group_by, entry)
    seen_ranks = join_lookup(
        seen, rankings.select(chart, entry, "place"), [chart, entry]
    ).drop(entry)
    search_depths = seen.groupBy(*group_by).agg((F.count("*") + k).alias("_depth"))
    candidate_ranks = explode_range(search_depths, F.col("_depth"), "place").drop(
        "_depth"
    )
    unseen_ranks = candidate_ranks.join(
        seen_ranks.hint("merge"), [*group_by, "place"], "left_anti"
    )
    return top_k_per_group(unseen_ranks, group_by, ["place"], k).join(
        broadcast_if_small(rankings), [chart, "place"]
    )
