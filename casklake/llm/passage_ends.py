"""Extend duplicate passage matches word by word to the passage boundaries.

Winnowed runs can miss a few words at each end of a passage. At each edge of a group of removed runs, the adjacent
words, or *context*, are therefore compared with those next to the retained occurrence. Only the hashes of the context
words (the ``flanks`` column) are shuffled between documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.llm.corpus import KEY_SCHEMA, join_findings
from casklake.llm.spans import SPANS_SCHEMA
from casklake.llm.tasks import Batches, iter_text_slices
from casklake.llm.words import NOT_SPACE
from casklake.sources.scratch import materialize, materialized

# A byte offset in a text, and whether the context follows or precedes it.
_EDGE_SCHEMA = "struct<offset: int, forward: boolean>"
_WORD_PATTERN = re.compile(NOT_SPACE + b"+")


def get_retained_context(
    runs: DataFrame, texts: DataFrame, max_words: int
) -> DataFrame:
    """Return the context around the retained occurrences (``flanks``) for each ``key`` with removed runs.

    ``runs`` holds the location of each removed run (``place``) and of its ``first`` occurrence. Each context has an
    ``edge`` of a group of overlapping runs and the hashes of up to ``max_words`` ``words`` beyond that edge in the
    first occurrence. A context is read once, however many duplicates reference it. The result is materialized.
    """
    with materialized(_find_outer_edges(runs)) as edges:
        edges_by_key = edges.groupBy(F.col("kept_key").alias("key")).agg(
            F.collect_set("kept_edge").alias("edges")
        )
        schema = f"kept_key {KEY_SCHEMA}, kept_edge {_EDGE_SCHEMA}, words array<binary>"
        raw_contexts = join_findings(texts, edges_by_key, "inner").mapInArrow(
            lambda batches: _read_context_words(batches, max_words), schema
        )
        with materialized(raw_contexts.distinct()) as contexts:
            edges_with_context = edges.join(
                contexts.hint("merge"), ["kept_key", "kept_edge"]
            )
            return materialize(
                edges_with_context.groupBy("key").agg(
                    F.collect_list(F.struct("edge", "words")).alias("flanks")
                )
            )


def find_matching_context_spans(text: Column, contexts: Column) -> Column:
    """Return the spans where a text matches its contexts from :func:`get_retained_context`.

    Texts without contexts are not sent to Python.
    """
    arrow_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    def match_contexts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, context_batch in batches:
            for row_slice, texts in iter_text_slices(text_batch):
                pairs = zip(texts, context_batch[row_slice].to_pylist())
                yield pa.array(
                    [
                        list(_iter_matching_spans(*pair)) if all(pair) else []
                        for pair in pairs
                    ],
                    arrow_type,
                )

    return F.arrow_udf(match_contexts, SPANS_SCHEMA)(
        F.when(F.isnotnull(contexts), text.cast("binary")), contexts
    )


def _find_outer_edges(runs: DataFrame) -> DataFrame:
    """Return both edges of each group of overlapping runs, with the matching ``kept_edge`` in document ``kept_key``."""
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("place.start", "place.end", "first"))
    )
    runs_by_key = runs.groupBy(F.col("place.key").alias("key")).agg(
        sorted_runs.alias("runs")
    )

    def build_edge(run: Column, side: str, is_covered: Column) -> Column:
        edge, kept_edge = (
            F.struct(location[side], F.lit(side == "end")).cast(_EDGE_SCHEMA)
            for location in (run, run["first"])
        )
        fields = (
            edge.alias("edge"),
            run["first"]["key"].alias("kept_key"),
            kept_edge.alias("kept_edge"),
        )
        return F.when(~is_covered.eqNullSafe(True), F.struct(*fields))

    def get_uncovered_edges(run: Column, index: Column) -> Column:
        overlaps_previous = F.get("runs", index - 1)["end"] > run["start"]
        overlaps_next = F.get("runs", index + 1)["start"] < run["end"]
        return F.array_compact(
            F.array(
                build_edge(run, "start", overlaps_previous),
                build_edge(run, "end", overlaps_next),
            )
        )

    return runs_by_key.select(
        "key", F.inline(F.flatten(F.transform("runs", get_uncovered_edges)))
    )


def _read_context_words(batches: Batches, max_words: int) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            edges = batch["edges"][row_slice]
            contexts = [
                [word_hash for word_hash, _ in islice(words, max_words)]
                for text, text_edges in zip(texts, edges.to_pylist())
                for words in _iter_words_from_edges(text, text_edges)
            ]
            yield pa.record_batch(
                {
                    "kept_key": batch["key"][row_slice].take(
                        edges.value_parent_indices()
                    ),
                    "kept_edge": edges.flatten(),
                    "words": pa.array(contexts, pa.list_(pa.binary())),
                }
            )


def _iter_matching_spans(
    text: bytes, contexts: list[dict]
) -> Iterator[tuple[int, int]]:
    edges = [context["edge"] for context in contexts]
    for context, edge, words in zip(
        contexts, edges, _iter_words_from_edges(text, edges)
    ):
        match_boundary = edge["offset"]
        for retained_hash, (word_hash, word_boundary) in zip(context["words"], words):
            if word_hash != retained_hash:
                break
            match_boundary = word_boundary
        if match_boundary != edge["offset"]:
            yield min(match_boundary, edge["offset"]), max(
                match_boundary, edge["offset"]
            )


def _iter_words_from_edges(
    text: bytes, edges: list[dict]
) -> Iterator[Iterator[tuple[bytes, int]]]:
    """Return an iterator per edge that scans outward, yielding each word's hash and outer boundary offset."""
    lowercase_text = text.lower()
    reversed_text = lowercase_text[::-1]

    def scan_words(offset: int, forward: bool) -> Iterator[tuple[bytes, int]]:
        for word in (
            _WORD_PATTERN.finditer(lowercase_text, offset)
            if forward
            else _WORD_PATTERN.finditer(reversed_text, len(text) - offset)
        ):
            yield xxhash.xxh3_64_digest(word[0]), (
                word.end() if forward else len(text) - word.end()
            )

    return (scan_words(**edge) for edge in edges)
