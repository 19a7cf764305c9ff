"""Operations on arrays of text spans. A span is a range of zero-based UTF-8 byte offsets with an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from casklake.llm.tasks import split_lists, iter_text_slices

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in order. Null is treated as an empty array.

    Starts and ends are sorted independently. A merged span ends wherever an end is less than the next start.
    """
    sentinel = F.array(F.lit(None).cast("int"))
    ends = F.concat(sentinel, F.sort_array(spans["end"]))
    starts = F.concat(F.sort_array(spans["start"]), sentinel)
    gaps = F.filter(
        F.zip_with(ends, starts, span),
        lambda gap: F.coalesce(gap["start"] < gap["end"], F.lit(True)),
    )

    def invert_gaps(gap_spans: Column) -> Column:
        n_spans = F.size(gap_spans) - 1
        return F.zip_with(
            F.slice(gap_spans["end"], 1, n_spans),
            F.slice(gap_spans["start"], 2, n_spans),
            span,
        )

    return F.coalesce(
        F.flatten(F.transform(F.array(gaps), invert_gaps)), F.array().cast(SPANS_SCHEMA)
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of a text that are outside the spans, which must be merged with :func:`merge_spans`."""
    return _remove_spans(text.cast("binary"), spans, whole_characters=False)


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove spans merged with :func:`merge_spans` from a text. Partially covered characters are removed entirely."""
    return _remove_spans(text.cast("binary"), spans, whole_characters=True).cast(
        "string"
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove spans in a Python UDF, since Spark would copy the whole text for each substring.

    Texts without spans are not sent to the Python worker.
    """

    def remove_ranges(text: bytes, offsets: list[int]) -> bytes:
        remaining = b"".join(
            text[start:end]
            for start, end in zip([0, *offsets[1::2]], [*offsets[::2], None])
        )
        return (
            remaining.decode(errors="ignore").encode()
            if whole_characters
            else remaining
        )

    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, batch_offsets in batches:
            for rows, texts in iter_text_slices(batch):
                pairs = zip(texts, split_lists(batch_offsets[rows]))
                yield pa.array(
                    [
                        text and remove_ranges(text, offsets.tolist())
                        for text, offsets in pairs
                    ],
                    pa.binary(),
                )

    span_offsets = F.flatten(
        F.transform(spans, lambda x: F.array(x["start"], x["end"]))
    )
    return F.coalesce(
        F.arrow_udf(remove_spans_udf, "binary")(
            F.when(F.size(spans) > 0, data), span_offsets
        ),
        data,
    )
