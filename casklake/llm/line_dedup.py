"""Line deduplication with content-defined chunking, using only built-in Spark functions.

A rolling hash is computed over each document's line hashes, and a chunk ends wherever it is a local minimum.
Boundaries depend only on nearby lines, so a repeated block is split the same way wherever it appears. Only its
first and last chunks depend on the surrounding text.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.llm.corpus import Corpus
from casklake.operators.frames import evaluate_once
from casklake.operators.ranking import first_per_group

# Match a line break not followed by a blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = r"\n(?![ \t\r]*(?:\n|\z))"


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, hashed_lines: int = 2
) -> DataFrame:
    """Remove chunks of lines from ``text`` that are byte-for-byte duplicates of an earlier chunk in the corpus.

    Keeps the first occurrence in the first document. Chunks have at least ``min_lines`` lines and average
    ``2 * min_lines - 1``. Texts below ``min_lines``, including null and empty ones, are unchanged. The rolling hash
    window is ``hashed_lines`` lines. Rows with the same ``doc_id`` and ``text`` count as one document and get
    the same result.

    Returns every row, adding the original ``n_lines``, ``n_lines_removed`` and ``n_bytes_removed``. A text with only
    duplicate chunks becomes empty. Each task deduplicates its chunks before the shuffle to avoid hot keys.
    """
    if min_lines < 2 or hashed_lines < 1:
        raise ValueError("min_lines must be at least 2, and hashed_lines at least 1")
    corpus = Corpus(docs)
    chunks_df = split_into_line_chunks(
        corpus.rows.select("key", "text"), min_lines, hashed_lines
    )
    # The hash makes sorting cheap. Chunks are duplicates only if their bytes also match.
    exempt_key = F.when(F.col("size") < min_lines, F.col("key"))
    keyed_df = chunks_df.withColumns(
        {"hash": F.xxhash64("chunk"), "exempt": exempt_key}
    )
    deduplicated_df = first_per_group(
        keyed_df, ["hash", "exempt", "chunk"], ["key", "line"]
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("line", "chunk")))["chunk"]
    rebuilt_df = deduplicated_df.groupBy("key").agg(
        F.array_join(sorted_chunks, "\n").alias("rest")
    )

    text = F.col("text")
    original_df = corpus.rows.select(
        "key",
        "carried",
        _line_count(text).alias("lines"),
        F.octet_length(text).alias("bytes"),
    )
    joined_df = original_df.join(rebuilt_df.hint("merge"), "key", "left")
    remaining_text = F.when(F.isnotnull("bytes"), F.coalesce("rest", F.lit("")))
    output_columns = {
        "text": remaining_text,
        "n_lines": F.col("lines"),
        "n_lines_removed": F.col("lines") - _line_count(remaining_text),
        "n_bytes_removed": F.coalesce(
            F.col("bytes") - F.octet_length(remaining_text), F.lit(0)
        ).cast("long"),
    }
    return corpus.unpack(joined_df, output_columns)


def split_into_line_chunks(
    texts: DataFrame, min_lines: int = 2, hashed_lines: int = 2
) -> DataFrame:
    """Split ``text`` into one row per ``chunk``, with its ``key``, zero-based start ``line`` and ``size`` in lines.

    Blank lines are not counted. Joining the chunks with newlines reconstructs the original text.
    """
    lines_df = texts.select(
        "key", evaluate_once(F.split("text", _LINE_BREAK_PATTERN)).alias("lines")
    )
    hashed_df = lines_df.withColumn(
        "hashes", evaluate_once(F.transform("lines", lambda line: F.xxhash64(line)))
    )
    rolling_hashes = F.transform(
        "hashes", lambda _, index: _rolling_hash(F.col("hashes"), index, hashed_lines)
    )
    rolling_hash_df = hashed_df.select(
        "key", "lines", evaluate_once(rolling_hashes).alias("rolling")
    )

    def is_chunk_start(index: Column) -> Column:
        is_interior = index.between(min_lines, F.size("lines") - min_lines)
        return (index == 0) | (
            is_interior & _is_local_minimum(F.col("rolling"), index - 1, min_lines - 1)
        )

    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), is_chunk_start)
    boundaries_df = rolling_hash_df.select(
        "key", "lines", evaluate_once(starts).alias("starts")
    )

    def build_chunk(start: Column, chunk_index: Column) -> Column:
        size = F.coalesce(F.get("starts", chunk_index + 1), F.size("lines")) - start
        content = F.array_join(F.slice("lines", start + 1, size), "\n")
        return F.struct(start.alias("line"), size.alias("size"), content.alias("chunk"))

    return boundaries_df.select("key", F.inline(F.transform("starts", build_chunk)))


def _rolling_hash(hashes: Column, index: Column, width: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the last ``width`` line hashes: rotate by lag, then XOR."""

    def rotate_hash(lag: int) -> Column:
        value = F.coalesce(F.get(hashes, index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    return reduce(
        lambda left, right: left.bitwiseXOR(right), map(rotate_hash, range(width))
    )


def _is_local_minimum(values: Column, index: Column, radius: int) -> Column:
    """Check whether the value at ``index`` is the minimum within ``radius``, breaking ties by lowest index."""
    value = F.get(values, index)
    conditions = (
        (value < F.get(values, index - offset))
        & (value <= F.get(values, index + offset))
        for offset in range(1, radius + 1)
    )
    return reduce(operator.and_, conditions)


def _line_count(text: Column) -> Column:
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return F.when(text != "", n_newlines + 1).otherwise(0).cast("long")
