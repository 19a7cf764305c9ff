"""Substring deduplication: remove paragraphs and passages that already occur earlier in the corpus.

Long paragraphs are bucketed with MinHash LSH. Distinct paragraphs that collide in a band are compared by the exact
Jaccard similarity of their shingles. Matches are grouped into connected components, and the first of each is retained.

Paragraph matching misses passages that are embedded in another paragraph or span many short lines. To find those,
the text is also winnowed: each window of ``passage_words`` words is represented by its MinHash, the run of
``min_words`` words in it with the minimum hash. Colliding runs are compared by their 128-bit digests, and matches
are extended outward to the passage boundaries.

A *unit* is a paragraph or a winnowed run. Its location, the ``place`` column, is its document key and byte span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.llm import spans
from casklake.llm.arrays import expand_counts, sliding_argmin, mix64, window_hashes
from casklake.llm.buckets import cluster_matches, find_candidate_buckets
from casklake.llm.corpus import (
    KEY_SCHEMA,
    MAX_ID,
    Corpus,
    filter_duplicated_values,
    join_findings,
)
from casklake.llm.minhash import LshBanding, find_similar_pairs
from casklake.llm.passage_ends import find_matching_context_spans, get_retained_context
from casklake.llm.tasks import Batches, build_list_array, iter_text_slices
from casklake.llm.words import NOT_SPACE, TokenizedTexts
from casklake.operators.ranking import first_per_group
from casklake.sources.scratch import (
    materialize,
    materialized,
    release,
    shuffle_files_freed,
)

_LOCATION_SCHEMA = f"struct<key: {KEY_SCHEMA}, start: int, end: int>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Duplicate detection settings. Words are split on whitespace and compared after ASCII lowercasing.

    A paragraph is a line of at least ``min_words`` words. Two paragraphs are duplicates if the Jaccard similarity of
    their ``shingle_words``-word shingles is at least ``similarity``. LSH finds a ``recall`` fraction of the pairs at
    that threshold, and more above it. Exact duplicate passages are always detected at ``passage_words`` words or
    more, and never below ``min_words``. ``tile_words`` limits how much a task compares at once and does not affect
    the result.
    """

    min_words: int = 32
    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    tile_words: int = 2**16

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError(
                "shingle_words, min_words and passage_words must be positive and in rising order"
            )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove all but the first occurrence in each duplicate cluster from ``text``. Return every row, adding:

    - ``repeated``: whether the text contains a member of any cluster, including the retained occurrence.
    - ``spans``: the merged byte ranges that were removed.
    - ``n_bytes`` and ``n_removed``: the original size and the total size of the spans, in bytes.
    - ``kept_in``: the sorted ids of the documents that retain the removed text or a near duplicate of it.

    An embedded passage is removed from its first word to its last, as far as it matches the retained occurrence.
    A run that overlaps its own first occurrence is not a duplicate. Null and empty texts are unchanged. Rows with
    the same ``doc_id`` and ``text`` are treated as one document and get the same result.
    """
    corpus = Corpus(docs)
    texts = corpus.rows.select("key", "text")
    with shuffle_files_freed(docs.sparkSession):
        schema = (
            f"place {_LOCATION_SCHEMA}, digest binary, words int, bands array<long>"
        )
        with materialized(
            texts.mapInArrow(lambda batches: _extract_units(batches, rules), schema)
        ) as units:
            exact_duplicates = _find_exact_duplicates(
                units.select("place", "digest", F.isnull("words").alias("is_run"))
            )
            paragraphs = materialize(
                first_per_group(
                    units.filter(F.isnotnull("words")), ["digest"], ["place"]
                )
            )
        near_duplicates = _find_near_duplicates(paragraphs, texts, rules)
        duplicate_runs = exact_duplicates.filter(
            F.col("is_run") & _does_not_overlap("first")
        )
        contexts = get_retained_context(
            duplicate_runs, texts, rules.passage_words - rules.min_words
        )
        findings = materialize(
            _aggregate_spans_by_document(exact_duplicates, near_duplicates).join(
                contexts.hint("merge"), "key", "left"
            )
        )
        release(paragraphs, exact_duplicates, near_duplicates, contexts)

    all_spans = F.concat(
        "spans", find_matching_context_spans(F.col("text"), F.col("flanks"))
    )
    rows = join_findings(corpus.rows, findings).withColumn(
        "removed", spans.merge_spans(all_spans)
    )
    removed_spans = F.col("removed")
    output_columns = {
        "text": spans.remove_spans_from_text(F.col("text"), removed_spans),
        "repeated": F.isnotnull("spans"),
        "spans": removed_spans,
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "n_removed": spans.total_span_length(removed_spans),
        "kept_in": F.coalesce("kept_in", F.array().cast("array<long>")),
    }
    return corpus.unpack(rows, output_columns)


def _find_exact_duplicates(units: DataFrame) -> DataFrame:
    """Return the location (``place``) of each duplicated unit and the location of its ``first`` occurrence."""
    candidates = filter_duplicated_values(units, F.xxhash64("digest"))
    location_bounds = candidates.groupBy("digest").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    with materialized(
        location_bounds.filter(F.col("first") != F.col("last")).drop("last")
    ) as first_occurrences:
        duplicates = materialize(
            candidates.join(first_occurrences.hint("merge"), "digest").drop("digest")
        )
    release(candidates)
    return duplicates


def _find_near_duplicates(
    paragraphs: DataFrame, texts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Map the location of each near-duplicate paragraph to the first location in its connected component."""
    member_columns = [
        F.lit(True).alias("probes"),
        F.lit(True).alias("indexed"),
        F.col("words").alias("weight"),
    ]
    candidates = find_candidate_buckets(
        paragraphs.select(
            F.explode("bands").alias("bucket"),
            F.col("place").alias("node"),
            *member_columns,
        )
    )

    # Shingles are only needed for paragraphs that share a bucket.
    nodes_by_key = candidates.groupBy(F.col("node.key").alias("key")).agg(
        F.collect_set("node").alias("nodes")
    )
    candidate_texts = join_findings(texts, nodes_by_key, "inner").select(
        "text", "nodes"
    )
    shingled = candidate_texts.mapInArrow(
        lambda batches: _shingle_batches(batches, rules),
        f"node {_LOCATION_SCHEMA}, shingles array<long>",
    )
    with materialized(shingled.dropDuplicates(["node"])) as shingles:
        near_duplicates = cluster_matches(
            candidates,
            lambda *tiles: find_similar_pairs(*tiles, rules.similarity),
            rules.tile_words,
            shingles,
        )
    release(candidates)
    return near_duplicates


def _aggregate_spans_by_document(
    exact_duplicates: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return the ``spans`` to remove and the ``kept_in`` document ids for each ``key`` with a cluster member."""
    joined = exact_duplicates.join(
        near_duplicates.toDF("first", "keeper").hint("merge"), "first", "left"
    )
    exact_members = joined.select(
        "place", F.coalesce("keeper", "first").alias("keeper")
    )
    members = exact_members.union(
        near_duplicates.select(F.explode(F.array("high", "low")), "low")
    )

    should_remove = _does_not_overlap("keeper")
    removed_spans = F.collect_set(
        F.when(should_remove, spans.span(F.col("place.start"), F.col("place.end")))
    )
    retained_doc_ids = F.collect_set(
        F.when(should_remove, F.nullif("keeper.key.id", F.lit(MAX_ID)))
    )
    spans_by_key = members.groupBy(F.col("place.key").alias("key")).agg(
        removed_spans.alias("spans"), retained_doc_ids.alias("kept_in")
    )
    return spans_by_key.withColumns(
        {"spans": spans.merge_spans(F.col("spans")), "kept_in": F.sort_array("kept_in")}
    )


def _does_not_overlap(earlier_col: str) -> Column:
    """Return whether ``place`` is disjoint from the earlier location in ``earlier_col``."""
    return (F.col("place.key") != F.col(f"{earlier_col}.key")) | (
        F.col("place.start") >= F.col(f"{earlier_col}.end")
    )


def _extract_units(batches: Batches, rules: PassageDedupConfig) -> Batches:
    banding = LshBanding.tuned(rules.similarity, rules.recall)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            words = TokenizedTexts(texts, NOT_SPACE)
            hashes = words.hashes()
            starts, lengths = _find_paragraphs(words, rules.min_words)
            bands = banding.keys(
                *_hash_shingles(hashes, starts, lengths, rules.shingle_words)
            )
            run_starts = _winnow_runs(words, hashes, rules)
            is_run = np.arange(len(starts) + len(run_starts)) >= len(starts)
            starts, ends = (
                np.r_[starts, run_starts],
                np.r_[starts + lengths, run_starts + rules.min_words],
            )

            # Seed the digest with the unit type so that a paragraph never matches a run.
            hash_bytes, item_size = hashes.tobytes(), hashes.itemsize
            digest_inputs = zip(
                (starts * item_size).tolist(),
                (ends * item_size).tolist(),
                is_run.tolist(),
            )
            digests = [
                xxhash.xxh3_128_digest(hash_bytes[start:end], seed)
                for start, end, seed in digest_inputs
            ]
            location_fields = [
                batch["key"][row_slice].take(words.owners[starts]),
                *words.byte_spans(starts, ends),
            ]
            yield pa.record_batch(
                {
                    "place": pa.StructArray.from_arrays(
                        location_fields, ["key", "start", "end"]
                    ),
                    "digest": pa.array(digests, pa.binary()),
                    "words": pa.array(ends - starts, pa.int32(), mask=is_run),
                    "bands": build_list_array(
                        bands.ravel(), np.where(is_run, 0, banding.bands)
                    ),
                }
            )


def _find_paragraphs(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and word count of each line with at least ``min_words`` words."""
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_bounds = np.r_[0, np.searchsorted(words.starts, newline_offsets)]
    lengths = np.diff(line_bounds)
    return line_bounds[:-1][lengths >= min_words], lengths[lengths >= min_words]


def _winnow_runs(
    words: TokenizedTexts, hashes: np.ndarray, rules: PassageDedupConfig
) -> np.ndarray:
    """Return the starting word index of the minimum-hash run in each window, without duplicates."""
    min_indices = sliding_argmin(
        window_hashes(hashes, rules.min_words),
        rules.passage_words - rules.min_words + 1,
    )
    run_starts = min_indices[words.whole_windows(rules.passage_words)]
    return run_starts[np.diff(run_starts, prepend=-1) != 0]


def _hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of the given word ranges and the shingle count of each range."""
    counts = lengths - shingle_words + 1
    range_indices, offsets = expand_counts(counts)
    return (
        mix64(window_hashes(hashes, shingle_words)[starts[range_indices] + offsets]),
        counts,
    )


def _shingle_batches(batches: Batches, rules: PassageDedupConfig) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            nodes = batch["nodes"][row_slice].flatten()
            columns = (
                batch["nodes"][row_slice].value_parent_indices(),
                nodes.field("start"),
                nodes.field("end"),
            )
            locations = zip(*(column.to_numpy().tolist() for column in columns))
            words = TokenizedTexts(
                [texts[text_index][start:end] for text_index, start, end in locations],
                NOT_SPACE,
            )
            starts = np.cumsum(words.counts) - words.counts
            shingles, counts = _hash_shingles(
                words.hashes(), starts, words.counts, rules.shingle_words
            )
            shingle_sets = [
                np.unique(hashes)
                for hashes in np.split(shingles.view(np.int64), np.cumsum(counts)[:-1])
            ]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "shingles": build_list_array(
                        np.concatenate(shingle_sets), map(len, shingle_sets)
                    ),
                }
            )
