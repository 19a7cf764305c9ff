"""Find string pairs within edit distance 1 without an all-pairs comparison.

Every single-character deletion variant of each string is hashed. For an insertion or deletion, a variant of the
longer string has the shorter string's hash. For a substitution, both strings produce the same hash at the same
position. The only false positives are hash collisions, which a final comparison removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casklake.operators.frames import (
    filter_not_null,
    repartition_for_fanout,
    union_all_by_name,
)
from casklake.operators.joins import broadcast_if_small
from casklake.sources.scratch import materialize

# Long strings are processed in blocks of this many characters. The text outside a block is hashed once
# per block rather than once per character.
BLOCK_LENGTH = 256


def find_pairs_within_one_edit(
    df: DataFrame, text_col: str, group_col: str, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Match rows with the same ``group_col`` whose full ``text_col`` values are within edit distance 1.

    Returns the two rows as the structs ``a`` and ``b``, with ``a < b``, and their ``distance``. Input rows
    must be distinct, and ``df`` is scanned several times.
    """
    text_id = F.xxhash64(group_col, text_col)
    texts = repartition_for_fanout(
        df.select(text_id, group_col, text_col).toDF("id", "group", "text"), "id"
    ).distinct()
    exact_matches = (
        df.groupBy(text_id.alias("first"))
        .count()
        .filter(F.col("count") > 1)
        .withColumn("second", F.col("first"))
    )
    candidates = union_all_by_name(
        [exact_matches, _find_one_edit_candidates(texts, block_length)]
    ).select("first", "second", "place")
    lookup = broadcast_if_small(df)

    def build_join_side(name: str) -> DataFrame:
        return lookup.select(
            text_id.alias(name), F.struct(*df.columns).alias(f"{name}_row")
        )

    left = F.col("first_row")
    right = F.col("second_row")
    left_variant = _remove_char_at(left[text_col], "place")
    distance = F.when(left[text_col] == right[text_col], 0).when(
        left_variant.isin(right[text_col], _remove_char_at(right[text_col], "place")), 1
    )
    return (
        candidates.join(build_join_side("second"), "second")
        .join(build_join_side("first"), "first")
        .filter(
            (left != right)
            & (left[group_col] == right[group_col])
            & distance.isNotNull()
        )
        .select(
            F.least(left, right).alias("a"),
            F.greatest(left, right).alias("b"),
            distance.alias("distance"),
        )
        .distinct()
    )


def _find_one_edit_candidates(texts: DataFrame, block_length: int) -> DataFrame:
    """Return candidate ID pairs where ``second`` deletes or substitutes the character at ``place`` in ``first``."""
    offset = F.explode(F.sequence(F.lit(1), F.length("inside")))
    deletion_variants = (
        _split_into_blocks(texts, block_length, block_length)
        .filter(F.col("inside") != "")
        .withColumn("offset", offset)
        .withColumns(
            {
                "inside": _remove_char_at(F.col("inside"), "offset"),
                "place": F.col("start") + F.col("offset"),
            }
        )
    )
    # Also hash each string as the shorter side of a pair, with blocks one character shorter and a null place.
    hashes = union_all_by_name(
        [deletion_variants, _split_into_blocks(texts, block_length, block_length - 1)]
    ).select(F.xxhash64("outside", "inside").alias("hash"), "place", "id")
    # Window partitions are bounded: a hash has at most one string per block position and alphabet character.
    hash_window = Window.partitionBy("hash")
    flagged = hashes.withColumn(
        "shared", F.min("id").over(hash_window) != F.max("id").over(hash_window)
    )
    shared_hashes = materialize(flagged.filter("shared").drop("shared"))

    left = filter_not_null(shared_hashes, "place").withColumnRenamed("id", "first")
    right = shared_hashes.withColumnRenamed("id", "second")
    deletions = left.join(right.filter(F.isnull("place")).drop("place"), "hash")
    substitutions = left.join(right, ["hash", "place"]).filter(
        F.col("first") < F.col("second")
    )
    return (
        union_all_by_name([deletions, substitutions])
        .groupBy("first", "second")
        .agg(F.min("place").alias("place"))
    )


def _split_into_blocks(texts: DataFrame, step: int, length: int) -> DataFrame:
    """Emit a block of ``length`` characters (``inside``) every ``step`` characters, with a hash of the rest."""
    start = F.col("start")
    prefix = F.left("text", start)
    suffix = F.substr("text", start + length + 1)
    return texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(step)))
    ).select(
        "id",
        "start",
        F.substr("text", start + 1, F.lit(length)).alias("inside"),
        F.xxhash64("group", prefix, suffix).alias("outside"),
    )


def _remove_char_at(text: Column, position_col: str) -> Column:
    return F.overlay(text, F.lit(""), position_col, 1)
