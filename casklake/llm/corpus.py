"""Documents with an internal composite key and the caller's passthrough columns packed into a struct."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.sources.scratch import materialize, materialized

# Sentinel for a null doc_id in a key, so that it sorts last.
MAX_ID = 2**63 - 1
# The fields are nullable to match the schema read back from Parquet. Otherwise, joins would need an extra cast and shuffle.
KEY_SCHEMA = "struct<id: long, text_hash: long>"


class Corpus:
    """Wrap a document DataFrame as ``rows`` with ``key``, ``text`` and ``carried`` columns.

    ``key`` holds the ``id`` and a hash of the text. It is never null, defines the sort order, and is shared
    only by rows that match on both. ``carried`` is a struct of all other columns, which prevents name collisions.
    """

    def __init__(self, docs_df: DataFrame):
        self._names = docs_df.columns
        aliases = [f"column_{index}" for index in range(len(self._names))]
        self._id_slot, text_alias = (
            aliases[self._position(name)] for name in ("doc_id", "text")
        )
        self._originals = [
            F.col("text" if alias == text_alias else f"carried.{alias}")
            for alias in aliases
        ]
        text = F.col(text_alias).cast("string")
        doc_id = F.coalesce(F.col(self._id_slot).cast("long"), F.lit(MAX_ID))
        self.rows = docs_df.toDF(*aliases).select(
            F.struct(doc_id, F.xxhash64(text)).cast(KEY_SCHEMA).alias("key"),
            text.alias("text"),
            F.struct(*(alias for alias in aliases if alias != text_alias)).alias(
                "carried"
            ),
        )

    @property
    def doc_id(self) -> Column:
        """The original ``doc_id`` column of :attr:`rows`."""
        return F.col(f"carried.{self._id_slot}").alias("doc_id")

    def unpack(
        self, df: DataFrame, result_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the original columns of a DataFrame derived from :attr:`rows`, adding or replacing ``result_columns``."""
        result_columns = result_columns or {}
        pending_columns = dict(result_columns)
        output_columns = []
        for name, original in zip(self._names, self._originals):
            if name.lower() in pending_columns:
                output_columns.append(
                    pending_columns.pop(name.lower()).alias(name.lower())
                )
            elif name.lower() not in result_columns:
                output_columns.append(original.alias(name))
        return df.select(
            *output_columns,
            *(column.alias(name) for name, column in pending_columns.items()),
        )

    def with_fields(self, struct_col: Column) -> DataFrame:
        """Return the documents with a column for each field of a struct computed from their ``text``."""
        df = self.rows.withColumn("record", struct_col)
        return self.unpack(
            df,
            {
                name: F.col("record")[name]
                for name in df.schema["record"].dataType.names
            },
        )

    def _position(self, column_name: str) -> int:
        lowercase_names = [name.lower() for name in self._names]
        if column_name not in lowercase_names:
            raise ValueError(
                f"documents need a column {column_name}, and have only {self._names}"
            )
        return (
            self._names.index(column_name)
            if column_name in self._names
            else lowercase_names.index(column_name)
        )


def join_findings(
    texts_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join texts to at most one row of findings per ``key``. A shuffle hash join streams the texts without sorting them."""
    return texts_df.join(findings_df.hint("shuffle_hash"), "key", how)


def filter_duplicated_values(
    df: DataFrame, value: Column, weight: Column | None = None
) -> DataFrame:
    """Return the rows whose ``value`` occurs more than once. Each row counts ``weight`` times (once by default).

    Only the values are shuffled for the count, and adaptive query execution can split a skewed key in the join.
    """
    counts_df = df.groupBy(value.alias("recurring")).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("times")
    )
    with materialized(
        counts_df.filter(F.col("times") > 1).select("recurring")
    ) as duplicates_df:
        return materialize(
            df.join(
                duplicates_df.hint("shuffle_hash"),
                value == F.col("recurring"),
                "left_semi",
            )
        )
