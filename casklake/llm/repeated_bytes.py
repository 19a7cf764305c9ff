"""Suffix-array deduplication: remove every long byte string that occurs more than once in a corpus.

The corpus is too large to index in one task, so it is partitioned so that identical strings are always co-located:

1. The *anchor* of a window is its minimizer, the minimum hash of its shorter substrings. Consecutive windows with the
   same anchor form a *chunk*. Identical windows share an anchor, so chunks whose anchor occurs only once are skipped.
2. Chunks are deduplicated and counted by their 128-bit digest, and the bytes of only one copy are fetched.
3. Chunks are batched by anchor, and each batch is indexed with its counts in a :class:`RunLengthIndex`, whose
   matching statistics identify the repeated windows.
4. A skewed anchor with more distinct bytes than fit in one index, such as a line on a third of all pages, is processed
   recursively with longer anchors. At the last level anchors are as long as the window, so each has one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.llm import spans
from casklake.llm.arrays import (
    expand_counts,
    sliding_argmin,
    find_true_runs,
    window_hashes,
)
from casklake.llm.corpus import Corpus, filter_duplicated_values, join_findings
from casklake.llm.run_length_index import RunLengthIndex
from casklake.llm.tasks import Batches, iter_text_slices, rebatch_by_group
from casklake.operators.frames import repartition_for_fanout
from casklake.operators.joins import join_lookup
from casklake.sources.scratch import materialize, release, shuffle_files_freed

# Anchor length at each recursion level, as a fraction of the window size.
_ANCHOR_LENGTH_RATIOS = (0.16, 0.64, 1.0)
_WINDOWS_PER_PASS = 2**16
_INDEX_BYTES = 2**18


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, max_anchor_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All occurrences are
    removed, including the first, so no copy of a duplicate row's text is kept. Every input row is returned, with:

    - ``spans``: the maximal removed byte ranges; ``n_bytes`` and ``n_removed``: the original and removed byte counts.
    - ``kept``: the remaining bytes. ``text``: the same bytes as a string, without partially removed characters.

    A null text is treated as empty and stays null. Document IDs are ignored. ``max_anchor_bytes`` limits the bytes
    that one anchor contributes to an index and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    corpus = Corpus(docs)
    data = F.coalesce("text", F.lit("")).cast("binary")
    anchor_lengths = sorted(
        {max(1, round(ratio * min_length)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    with shuffle_files_freed(docs.sparkSession):
        texts = corpus.rows.select(
            "key", data.alias("data"), F.lit(1).cast("long").alias("copies")
        )
        repeats = _find_repeats(texts, min_length, anchor_lengths, max_anchor_bytes)

    spans_by_key = repeats.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    rows = join_findings(corpus.rows, spans_by_key).withColumn(
        "spans", spans.merge_spans(F.col("spans"))
    )
    removed_spans = F.col("spans")
    output_columns = {
        "text": spans.remove_spans_from_text(F.col("text"), removed_spans),
        "kept": spans.remove_spans_from_bytes(data, removed_spans),
        "spans": removed_spans,
        "n_bytes": F.length(data).cast("long"),
        "n_removed": spans.total_span_length(removed_spans),
    }
    return corpus.unpack(rows, output_columns)


def _find_repeats(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Return the ``(key, start, end)`` ranges of repeated windows in ``(key, data, copies)`` rows."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies long, start int, end int, anchor long, periodic boolean, digest binary"
    chunks = materialize(
        texts.mapInArrow(
            partial(_split_into_chunks, window=window, anchor_length=anchor_lengths[0]),
            schema,
        )
    )
    candidates = filter_duplicated_values(
        chunks, F.col("anchor"), F.col("copies") + F.col("periodic").cast("long")
    )
    release(chunks)

    distinct_chunks = materialize(_deduplicate_chunks(candidates, texts))
    chunk_repeats = _find_chunk_repeats(
        distinct_chunks, window, anchor_lengths[1:], max_anchor_bytes
    )
    release(distinct_chunks)

    matched = candidates.join(
        chunk_repeats.toDF("digest", "from", "to").hint("merge"), "digest"
    )
    text_offsets = [
        (F.col("start") + F.col(bound)).alias(name)
        for bound, name in (("from", "start"), ("to", "end"))
    ]
    repeats = materialize(matched.select("key", *text_offsets))
    release(candidates, chunk_repeats)
    return repeats


def _deduplicate_chunks(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct chunk, with its digest as ``key`` plus ``data``, ``copies`` and ``anchor``."""
    source = F.min(F.struct("key", "start", "end")).alias("source")
    counts = chunks.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), source
    )
    request = F.struct("source.start", "source.end", "digest", "copies", "anchor")
    requests = counts.groupBy(F.col("source.key").alias("key")).agg(
        F.collect_list(request).alias("requests")
    )
    sources = join_findings(texts.select("key", "data"), requests, "inner").select(
        "data", "requests"
    )
    return sources.mapInArrow(
        _fetch_chunks, "key binary, data binary, copies long, anchor long"
    )


def _find_chunk_repeats(
    chunks: DataFrame,
    window: int,
    next_anchor_lengths: Sequence[int],
    max_anchor_bytes: int,
) -> DataFrame:
    """Return the repeated ranges within distinct chunks, using the output schema of :func:`_find_repeats`."""

    def index_and_match(df: DataFrame) -> DataFrame:
        by_anchor = repartition_for_fanout(df, "anchor").sortWithinPartitions("anchor")
        return by_anchor.mapInArrow(
            partial(_mark_long_matches, window=window), "key binary, start int, end int"
        )

    anchor_sizes = chunks.groupBy("anchor").agg(F.sum(F.length("data")).alias("bytes"))
    hot_anchors = materialize(
        anchor_sizes.filter(F.col("bytes") > max_anchor_bytes).select("anchor")
    )
    if next_anchor_lengths and not hot_anchors.isEmpty():
        hot_chunks = join_lookup(chunks, hot_anchors, ["anchor"], "left_semi").drop(
            "anchor"
        )
        hot_repeats = _find_repeats(
            hot_chunks, window, next_anchor_lengths, max_anchor_bytes
        )
        repeats = materialize(
            index_and_match(
                join_lookup(chunks, hot_anchors, ["anchor"], "left_anti")
            ).union(hot_repeats)
        )
        release(hot_repeats)
    else:
        repeats = materialize(index_and_match(chunks))
    release(hot_anchors)
    return repeats


def _split_into_chunks(batches: Batches, window: int, anchor_length: int) -> Batches:
    """Split texts into overlapping chunks so that every window is contained in exactly one chunk."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["data"]):
            data = b"".join(texts)
            offsets = np.cumsum([0, *map(len, texts)])
            pass_starts = range(0, len(data) - window + 1, _WINDOWS_PER_PASS)
            runs = [
                _find_anchor_runs(data, offsets, pass_start, window, anchor_length)
                for pass_start in pass_starts
            ]
            if not runs:
                continue
            text_indices, starts, ends, anchors, periodic = map(
                np.concatenate, zip(*runs)
            )
            digests = [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"][rows].take(text_indices),
                    "copies": batch["copies"][rows].take(text_indices),
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "end": (ends - offsets[text_indices]).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "periodic": periodic,
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _find_anchor_runs(
    data: bytes, offsets: np.ndarray, pass_start: int, window: int, anchor_length: int
) -> tuple:
    """Find the chunks in one pass over the concatenated texts, beginning with the window at ``pass_start``.

    Return each chunk's text index, start, end and anchor, and whether that anchor repeats within the chunk.
    """
    segment = np.frombuffer(data, np.uint8)[
        pass_start : pass_start + _WINDOWS_PER_PASS + window - 1
    ]
    hashes = window_hashes(segment, anchor_length)
    positions = sliding_argmin(hashes, window - anchor_length + 1)
    anchors = hashes[positions]
    is_run_start = np.r_[True, anchors[1:] != anchors[:-1], True]
    is_run_start[
        np.clip(np.r_[offsets, offsets - window + 1] - pass_start, 0, len(anchors))
    ] = True
    run_bounds = np.flatnonzero(is_run_start) + pass_start

    # Only periodic text keeps the same anchor for longer than a window. Split those runs to limit the chunk size.
    run, part = expand_counts(-(-np.diff(run_bounds) // window))
    starts = run_bounds[run] + part * window
    ends = np.minimum(starts + window, run_bounds[run + 1]) + window - 1
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = ends <= offsets[text_indices + 1]
    periodic = positions[starts - pass_start] != positions[ends - window - pass_start]
    return tuple(
        values[in_bounds]
        for values in (
            text_indices,
            starts,
            ends,
            anchors[starts - pass_start],
            periodic,
        )
    )


def _fetch_chunks(batches: Batches) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["data"]):
            requests = batch["requests"][rows]
            starts, ends, digests, copies, anchors = requests.flatten().flatten()
            locations = (
                column.to_numpy().tolist()
                for column in (requests.value_parent_indices(), starts, ends)
            )
            data = pa.array(
                [
                    texts[text_index][start:end]
                    for text_index, start, end in zip(*locations)
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {"key": digests, "data": data, "copies": copies, "anchor": anchors}
            )


def _mark_long_matches(batches: Batches, window: int) -> Batches:
    for chunks, _ in rebatch_by_group(batches, ["anchor"], _INDEX_BYTES):
        index = RunLengthIndex(chunks["data"].to_pylist(), chunks["copies"].to_numpy())
        starts, ends = find_true_runs(index.matching_statistics() >= window)
        chunk_indices = np.searchsorted(index.starts, starts, side="right") - 1
        yield pa.record_batch(
            {
                "key": chunks["key"].take(chunk_indices),
                "start": (starts - index.starts[chunk_indices]).astype(np.int32),
                "end": (ends + window - 1 - index.starts[chunk_indices]).astype(
                    np.int32
                ),
            }
        )
