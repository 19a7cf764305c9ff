"""As-of (point-in-time) join: match each row to the version of its key in effect on its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.joins import broadcast_if_small, join_lookup
from casklake.sources.scratch import materialize, release


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], date_col: str, since: str
) -> DataFrame:
    """Left join each row to the version with the latest ``since`` date on or before its ``date_col``.

    ``versions`` must have one row per key and ``since`` date. Unmatched rows get nulls.

    A range join would compare each row with every version of its key. Instead, the distinct dates and the
    versions are unioned into one timeline per key, whose size is bounded by the date range rather than the row
    count. Rows then look up their version with a single equi-join.
    """
    versions = materialize(filter_not_null(versions, *keys, since))
    key_dates = filter_not_null(df, *keys, date_col).select(*keys, date_col).distinct()
    timeline = union_all_by_name(
        [
            key_dates,
            versions.select(
                *keys, F.col(since).alias(date_col), F.col(since).alias("_start")
            ),
        ]
    )
    latest_start = F.max("_start").over(Window.partitionBy(*keys).orderBy(date_col))
    effective_dates = (
        timeline.withColumn(since, latest_start)
        .filter(F.isnull("_start"))
        .drop("_start")
    )
    versions_by_date = materialize(
        effective_dates.join(broadcast_if_small(versions), [*keys, since])
    )
    release(versions)
    return join_lookup(df, versions_by_date, [*keys, date_col], "left")
