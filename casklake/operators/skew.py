"""Data skew detection and salting of hot keys across multiple tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.operators.frames import row_hash, get_shuffle_partitions, create_small_df

SALT_COLUMN = "_salt"

_MAX_SALTS = 8192
_BUCKETS_PER_SALT = 8
_MIN_BUCKETS = 1024
# Rows count as already clustered if a shuffle could not reduce the chunk count by more than this factor.
_MAX_SCATTER_FACTOR = 4
# Minimum size at which a chunk (or "piece": the rows of one key in one partition) justifies its own file.
_LARGE_CHUNK_ROWS = 50_000


class KeyDistribution:
    """The distribution of a DataFrame's rows over ``keys``, computed in one pass over those columns.

    Keys are counted in at most 65,536 hash buckets, so the shuffle and the result stay bounded at any cardinality.
    A bucket's salt count is its row count divided by the target rows per task, rounded up.

    If each source file holds a single key, pass ``files`` with each file's keys and row ``count`` to skip the scan.
    A large file then counts as one chunk, as do all small files of a key together, which Spark packs into few tasks.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], files: DataFrame | None = None
    ):
        self._rows = df
        target_tasks = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
        typed_keys = [F.col(key).cast(df.schema[key].dataType) for key in keys]
        self._bucket = F.pmod(
            F.xxhash64(*typed_keys), max(target_tasks * _BUCKETS_PER_SALT, _MIN_BUCKETS)
        )

        bucket = self._bucket.alias("bucket")
        is_large = F.col("count") >= _LARGE_CHUNK_ROWS
        if files is None:
            chunks = df.groupBy(bucket, F.spark_partition_id().alias("task")).count()
            chunk_count = F.count("*")
        else:
            chunks = files.coalesce(1).select(
                bucket, F.monotonically_increasing_id().alias("task"), "count"
            )
            chunk_count = F.count_if(is_large) + F.bool_or(~is_large).cast("int")
        totals = [
            F.sum("count").alias("size"),
            chunk_count.alias("pieces"),
            F.max("task").alias("last_task"),
        ]
        large_chunk_rows = F.sum(F.when(is_large, F.col("count")).otherwise(0)).alias(
            "bulk"
        )
        self._buckets = (
            chunks.groupBy("bucket")
            .agg(*totals, large_chunk_rows, F.max("count").alias("largest_piece"))
            .collect()
        )
        rows_per_task = sum(row.size for row in self._buckets) / target_tasks
        self._hot = [
            (row.bucket, math.ceil(row.size / rows_per_task))
            for row in self._buckets
            if row.size > rows_per_task
        ]
        self._lumped = any(row.largest_piece > rows_per_task for row in self._buckets)

    @property
    def in_large_pieces(self) -> bool:
        """Whether enough rows are in large chunks that compacting the small ones does not justify a full shuffle."""
        chunk_count = sum(row.pieces for row in self._buckets)
        return (
            0
            < chunk_count
            <= _MAX_SCATTER_FACTOR
            * sum(row.bulk for row in self._buckets)
            // _LARGE_CHUNK_ROWS
        )

    @property
    def already_grouped(self) -> bool:
        """Whether a shuffle would neither increase parallelism nor significantly reduce the number of small chunks."""
        partition_count = max((row.last_task + 1 for row in self._buckets), default=0)
        chunk_count = sum(row.pieces for row in self._buckets)
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        bucket_count = len(self._buckets)
        has_few_chunks = chunk_count <= _MAX_SCATTER_FACTOR * max(
            partition_count, bucket_count
        )
        return partition_count >= min(parallelism, bucket_count) and (
            has_few_chunks or self.in_large_pieces
        )

    def salted(self) -> DataFrame:
        """Return the DataFrame with a :data:`SALT_COLUMN`, which is 0 except for hot keys.

        The salt is derived from the row's current partition ID, which spreads even identical rows. If a hot key is
        concentrated in too few partitions, a hash of the whole row is mixed in. Either way the salt is
        deterministic, so a retried task distributes its rows the same way.
        """
        partition_id = F.spark_partition_id()
        salt = F.pmod(
            (
                F.hash(partition_id, row_hash(self._rows))
                if self._lumped
                else partition_id
            ),
            "_salts",
        )
        return (
            self._with_salt_count(self._rows)
            .withColumn(SALT_COLUMN, salt)
            .drop("_salts")
        )

    def once_per_salt(self, lookup: DataFrame) -> DataFrame:
        """Replicate each ``lookup`` row once for every :data:`SALT_COLUMN` value that its key uses."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return (
            self._with_salt_count(lookup).withColumn(SALT_COLUMN, salts).drop("_salts")
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        # Fewer than _MAX_SALTS buckets can be hot, which bounds the broadcast size.
        salt_counts = F.broadcast(
            create_small_df(df.sparkSession, self._hot, "_bucket bigint, _salts int")
        )
        joined = df.withColumn("_bucket", self._bucket).join(
            salt_counts, "_bucket", "left"
        )
        return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
            "_bucket"
        )


def repartition_skew_aware(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys across multiple partitions.

    Skips the shuffle if the data is already clustered, such as date-ordered sales being written by month.
    """
    distribution = KeyDistribution(df, keys)
    return (
        df
        if distribution.already_grouped
        else distribution.salted()
        .hint("rebalance", *keys, SALT_COLUMN)
        .drop(SALT_COLUMN)
    )
