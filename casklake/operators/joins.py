"""Skew-aware joins between a large DataFrame and a lookup table of any size.

The lookup's size is measured first. A small lookup is broadcast, which avoids a shuffle. For a large
one, both sides are shuffled and hot keys are salted across several tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from casklake.operators.frames import filter_not_null, collect_literals, row_hash
from casklake.operators.skew import SALT_COLUMN, KeyDistribution

# Session config key and default for the maximum in-memory size of a broadcast table, in bytes.
BROADCAST_LIMIT = "spark.casklake.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BYTES_PER_ROW = 40
_BYTES_PER_FIELD = 16
_MAX_FILTER_VALUES = 100
_MAX_FILTER_RANGES = 24
_MAX_PREFIX_LENGTH = 32
_KEY_SAMPLE_SIZE = 2_000
_STREAM_SALTS = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size of ``rows`` is within the broadcast limit.

    Scans the data once. File sizes are not a usable estimate, since Parquet can compress data a hundredfold.
    """
    lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType | DateType | BooleanType)
    ]
    row_bytes = sum(
        lengths, F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns))
    )
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit, and a sort-merge join hint otherwise."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    The result has the columns of ``rows`` in order, followed by the lookup's non-key columns. The size check
    evaluates the lookup eagerly, so materialize it first if it is expensive to compute. To skip the check,
    pass a precomputed :func:`fits_broadcast` result as ``fits``.
    """
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys)
    if fits is None:
        fits = fits_broadcast(lookup)
    if fits:
        return _join(rows, F.broadcast(lookup), keys, how, nulls_match)
    if rows.isStreaming:
        # A stream cannot be profiled for skew in advance, so all keys are salted uniformly.
        salted = rows.withColumn(
            SALT_COLUMN, F.pmod(row_hash(rows), _STREAM_SALTS).cast("int")
        )
        replicated = lookup.withColumn(
            SALT_COLUMN, F.explode(F.lit(list(range(_STREAM_SALTS))))
        ).hint("merge")
        return _join(salted, replicated, [*keys, SALT_COLUMN], how, nulls_match).drop(
            SALT_COLUMN
        )
    distribution = KeyDistribution(rows, keys)
    replicated = distribution.once_per_salt(lookup).hint("merge")
    return _join(
        distribution.salted(), replicated, [*keys, SALT_COLUMN], how, nulls_match
    ).drop(SALT_COLUMN)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, using :func:`push_down_key_filter` to prune the scan."""
    return join_lookup(
        push_down_key_filter(rows, keys_df, key), keys_df, [key], "left_semi"
    )


def push_down_key_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Pre-filter rows for a join, with an IN list if ``keys_df`` has few keys and a few covering ranges otherwise.

    Unlike the join, the filter is pushed down to the scan, which can skip most of a table sorted by the key. Keys
    are grouped into ranges by prefix, so an old outlier gets its own range instead of widening that of recent keys.
    """
    keys = filter_not_null(keys_df, key).select(key)
    text = F.col(key).cast("string")
    key_count, prefix_length = _profile_keys(keys, text)
    if key_count <= _MAX_FILTER_VALUES:
        return rows.filter(F.col(key).isin(collect_literals(keys, key_count)))
    ranges = keys.groupBy(F.substring(text, 1, prefix_length)).agg(
        F.array(F.min(key), F.max(key)).alias("ends")
    )
    bounds = collect_literals(ranges.select(F.explode("ends")), _MAX_FILTER_VALUES + 1)
    if len(bounds) > _MAX_FILTER_VALUES:
        # The range count was approximate. If there are too many ranges, leave the filtering to the join.
        return rows
    return rows.filter(
        reduce(operator.or_, map(F.col(key).between, bounds[::2], bounds[1::2]))
    )


def within_bounds(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is within the min/max range of ``other``. Rows outside it cannot match."""
    bounds = collect_literals(
        other.agg(F.array(F.min(key), F.max(key)).alias("ends")).select(
            F.explode("ends")
        ),
        2,
    )
    return rows.filter(F.col(key).between(*bounds) if bounds else F.lit(False))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    return _join(left, right, keys, how, nulls_match=True)


def _profile_keys(keys: DataFrame, text: Column) -> tuple[int, int]:
    """Return the key count and the longest ``text`` prefix length that stays within ``_MAX_FILTER_RANGES`` ranges.

    A prefix that is too long for a sample is also too long for the full set. All keys are therefore truncated to
    the length the sample allows and counted, and only the distinct prefixes are tested at each shorter length.
    """
    sample = keys.limit(_KEY_SAMPLE_SIZE).select(
        text.alias("text"), F.lit(1).alias("count")
    )
    sample_count, length = _longest_prefix(sample, _MAX_PREFIX_LENGTH)
    if sample_count < _KEY_SAMPLE_SIZE:
        return sample_count, length
    return _longest_prefix(
        keys.groupBy(F.substring(text, 1, length).alias("text")).count(), length
    )


def _longest_prefix(counted: DataFrame, at_most: int) -> tuple[int, int]:
    """Compute the key count and prefix length for :func:`_profile_keys` from ``text`` and ``count`` rows."""
    lengths = counted.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(at_most)))
    )
    prefix_count = F.approx_count_distinct(F.left("text", "length")).alias("prefixes")
    counts = lengths.groupBy("length").agg(F.sum("count").alias("keys"), prefix_count)
    valid_lengths = counts.filter(F.col("prefixes") <= _MAX_FILTER_RANGES).select(
        "keys", "length"
    )
    return max(map(tuple, valid_lengths.collect()), default=(0, 0))


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    equal = F.equal_null if nulls_match else operator.eq
    condition = reduce(
        operator.and_,
        (equal(F.col(key), F.col(other)) for key, other in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
