"""Benchmark decontamination: detect and remove benchmark passages from training documents.

The benchmark's word n-grams are broadcast as a hash set, so documents are scanned map-side without a shuffle.
Every hash match is verified against the actual words to rule out collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.llm import spans
from casklake.llm.arrays import window_hashes
from casklake.llm.corpus import Corpus
from casklake.llm.tasks import BoundedCache, map_texts, broadcast_model
from casklake.llm.words import LETTER_OR_DIGIT, TokenizedTexts
from casklake.operators.ranking import with_running_sums
from casklake.sources.scratch import materialize, materialized, release

DEFAULT_SET_BYTES = 8 * 2**20

_BYTES_PER_ITEM = 64
# A bitmap prefilter with at least 2**4 slots per n-gram rejects most hashes before the binary search.
_SPARE_FLAG_BITS = 4
_MIN_FLAG_BITS = 18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_set_bytes: int = DEFAULT_SET_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Items are matched on n-grams
    of ``window`` words, and shorter items are matched in full. Adds these columns:

    - ``n_words``: the word count. ``n_hit``: the number of matched words. ``contaminated``: whether any matched.
    - ``spans``: the merged byte ranges covered by matches.
    - ``items``: the distinct matched item ids, as sorted strings. Items with a null id match but are not listed.

    Null and empty texts have no words in either input. Every document is scanned, including duplicates.
    A benchmark larger than ``max_set_bytes`` is broadcast in batches of that size, with one scan per batch.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(docs)
    empty_matches = {
        "spans": F.array().cast(spans.SPANS_SCHEMA),
        "items": F.array().cast("array<string>"),
    }
    matches_df = checkpoint_df = corpus.rows.withColumns(
        empty_matches | {"word_spans": empty_matches["spans"]}
    )
    broadcast_index = None
    for items in _split_benchmark(benchmark, max_set_bytes):
        if broadcast_index is not None:
            # Materialize the previous scan before the next broadcast, so only one batch is in memory at a time.
            matches_df = materialize(matches_df)
            release(checkpoint_df)
            checkpoint_df = matches_df
            broadcast_index.destroy()
        broadcast_index = broadcast_model(docs.sparkSession, NgramIndex(items, window))
        matches_df = _accumulate_matches(matches_df, broadcast_index)

    output_columns = {
        "n_words": F.col("n_words"),
        "n_hit": spans.total_span_length(F.col("word_spans")),
        "contaminated": F.size("spans") > 0,
        "spans": F.col("spans"),
        "items": F.sort_array("items"),
    }
    return corpus.unpack(matches_df, output_columns)


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that :func:`find_contamination` does not flag, with their columns unchanged."""
    corpus = Corpus(docs)
    annotated_df = find_contamination(
        corpus.rows.select(corpus.doc_id, "*"), benchmark, window
    )
    return corpus.unpack(annotated_df.filter(~F.col("contaminated")))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return all documents, with the spans from :func:`find_contamination` removed from ``text``."""
    corpus = Corpus(docs)
    annotated_df = find_contamination(
        corpus.rows.select(corpus.doc_id, "*"), benchmark, window
    )
    return corpus.unpack(
        annotated_df,
        {"text": spans.remove_spans_from_text(F.col("text"), F.col("spans"))},
    )


def _split_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[Sequence[tuple[str | None, bytes]]]:
    """Yield the items in one or more batches, each at most ``max_bytes`` excluding its first item."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.col("text").cast("string").cast("binary").alias("data"),
    )
    items = items.filter(F.length("data") > 0)
    item_bytes = F.length("data").cast("long") + _BYTES_PER_ITEM
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        yield items.collect()
        return
    cumulative_df = with_running_sums(
        items.distinct(), {"bytes": item_bytes}, ["item_id", "data"]
    )
    with materialized(
        cumulative_df.select(
            "item_id", "data", F.ceil(F.col("bytes") / max_bytes).alias("part")
        )
    ) as batched_df:
        for (batch_id,) in batched_df.select("part").distinct().collect():
            yield batched_df.filter(F.col("part") == batch_id).drop("part").collect()


def _accumulate_matches(df: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    schema = f"n_words long, word_spans {spans.SPANS_SCHEMA}, spans {spans.SPANS_SCHEMA}, items array<string>"
    scanned_df = df.withColumn(
        "found", map_texts(lambda texts: broadcast_index.value.scan(texts), schema)
    )
    merged_spans = {
        name: spans.merge_spans(F.concat(name, f"found.{name}"))
        for name in ("word_spans", "spans")
    }
    totals = {
        "n_words": F.col("found.n_words"),
        "items": F.array_union("items", "found.items"),
    }
    return scanned_df.withColumns(merged_spans | totals).drop("found")


class NgramIndex:
    """Sorted benchmark n-gram hashes, grouped by n-gram width, with the original words for verifying matches."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        self._ids = [item_id for item_id, _ in items]
        self._words = words = TokenizedTexts(
            [bytes(text) for _, text in items], LETTER_OR_DIGIT
        )
        word_hashes = words.hashes()
        widths = np.minimum(words.counts, window)
        flag_bits = max(
            len(word_hashes).bit_length() + _SPARE_FLAG_BITS, _MIN_FLAG_BITS
        )
        self._flags = np.zeros(2**flag_bits, bool)
        self._shift = 64 - flag_bits
        self._sets: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            starts = np.flatnonzero(words.whole_windows(width))
            starts = starts[widths[words.owners[starts]] == width]
            hashes = window_hashes(word_hashes, width)[starts]
            order = np.argsort(hashes)
            self._sets[width] = hashes[order], starts[order]
            self._flags[hashes >> self._shift] = True

    def scan(self, texts: Sequence[bytes | None]) -> list[tuple]:
        """Return the word count, matched word spans, matched byte spans and matched item ids for each text."""
        words = TokenizedTexts(texts, LETTER_OR_DIGIT)
        word_spans, item_ids = [], [set() for _ in texts]
        for start, end, ids in self._verified_hits(words):
            item_ids[words.owners[start]] |= ids
            if word_spans and word_spans[-1][0] <= start < word_spans[-1][1]:
                word_spans[-1][1] = max(end, word_spans[-1][1])
            else:
                word_spans.append([start, end])

        results = [
            (count, [], [], list(ids - {None}))
            for count, ids in zip(words.counts.tolist(), item_ids)
        ]
        starts, ends = np.array(word_spans, np.intp).reshape(-1, 2).T
        offsets = np.cumsum(words.counts) - words.counts
        for row, start, end, *byte_span in zip(
            words.owners[starts], starts, ends, *words.byte_spans(starts, ends)
        ):
            results[row][1].append((start - offsets[row], end - offsets[row]))
            results[row][2].append(tuple(byte_span))
        return results

    def _verified_hits(self, words: TokenizedTexts) -> Iterator[tuple[int, int, set]]:
        word_hashes = words.hashes()
        item_id_cache = BoundedCache(self._items_with)
        for width, (indexed_hashes, _) in self._sets.items():
            hashes = window_hashes(word_hashes, width)
            starts = np.flatnonzero(
                self._flags[hashes >> self._shift] & words.whole_windows(width)
            )
            lows, highs = (
                np.searchsorted(indexed_hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            for start, low, high in np.c_[starts, lows, highs][lows < highs].tolist():
                if ids := item_id_cache[words.spell(start, width), width, low, high]:
                    yield start, start + width, ids

    def _items_with(self, candidate: tuple[bytes, int, int, int]) -> set:
        """Return the ids of items within a range of equal hashes whose n-gram matches the candidate exactly."""
        ngram, width, low, high = candidate
        starts = self._sets[width][1][low:high]
        return {
            self._ids[self._words.owners[start]]
            for start in starts
            if self._words.spell(start, width) == ngram
        }
