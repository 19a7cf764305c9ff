"""Exact-size stratified random sampling that is deterministic for a given input and seed.

Each row gets a sampling key between 0 and 1 from a hash of its content, and the lowest keys in each stratum are
selected. Duplicate rows get separate keys, so they are sampled independently. As in Meng, "Scalable Simple Random
Sampling and Stratified Sampling" (2013), only keys below a cutoff slightly above the fraction are
ranked. The probability that too few rows pass the cutoff is below one in 10^20.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.operators.frames import explode_range, evaluate_once
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import with_row_number
from casklake.sources.scratch import materialize_all

# Sampling keys for this many copies of a row are checked during the scan, so nearly all rows are rejected early.
_EXPECTED_MAX_COPIES = 3


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fraction: float,
    seed: int,
    near_key: Sequence[str] | None = None,
) -> DataFrame:
    """Sample ``fraction`` of each stratum's rows, rounded up, uniformly and without replacement.

    ``near_key`` lists columns that form a nearly unique key. If given, only those are read to detect heavily
    duplicated rows. It affects performance only, not the sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    columns = df.columns
    count = F.col("count")
    sample_size = F.ceil(count * F.lit(Decimal(str(fraction)))).cast("long")
    cutoff = (sample_size + 10 * F.sqrt(sample_size) + 100) / count
    keyed = df.withColumn("_key", F.xxhash64(*(near_key or columns)))
    strata = (
        df.groupBy(stratum)
        .count()
        .select(stratum, sample_size.alias("_quota"), cutoff.alias("_cutoff"))
    )
    frequent_keys = (
        keyed.groupBy("_key")
        .count()
        .filter(count > _EXPECTED_MAX_COPIES)
        .select("_key", F.lit(True).alias("_crowded"))
    )
    strata, frequent_keys = materialize_all(df.sparkSession, [strata, frequent_keys])

    # xxhash64 skips nulls, so hash each column's null indicator as well.
    content_hash = evaluate_once(
        F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))
    )
    min_sampling_key = F.least(
        *(
            _sampling_key(F.lit(copy_index))
            for copy_index in range(1, _EXPECTED_MAX_COPIES + 1)
        )
    )
    candidates = (
        join_lookup(
            join_lookup(keyed, strata, [stratum], "left", nulls_match=True),
            frequent_keys,
            ["_key"],
            "left",
        )
        .withColumn("_content", content_hash)
        .filter(F.col("_crowded") | (min_sampling_key < F.col("_cutoff")))
        .groupBy(*columns, "_content", "_quota", "_cutoff")
        .count()
        .filter((count > 1) | (_sampling_key(F.lit(1)) < F.col("_cutoff")))
    )
    exploded = explode_range(candidates, count, "_copy").withColumn(
        "_ticket", _sampling_key(F.col("_copy"))
    )
    below_cutoff = exploded.filter(F.col("_ticket") < F.col("_cutoff")).select(
        *columns, "_quota", "_ticket"
    )
    ranked = with_row_number(below_cutoff, "_place", ["_ticket", *columns], [stratum])
    return ranked.filter(F.col("_place") <= F.col("_quota")).select(*columns)


def _sampling_key(copy_index: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64("_content", copy_index.cast("long")), 11
    ) / float(2**53)
