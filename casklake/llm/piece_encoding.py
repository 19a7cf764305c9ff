"""SentencePiece encoding and decoding of documents, in one pass and without a shuffle."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casklake.llm.arrays import iter_slices_by_size
from casklake.llm.corpus import Corpus
from casklake.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from casklake.llm.tasks import (
    BoundedCache,
    build_list_array,
    map_texts,
    broadcast_model,
)
from casklake.llm.viterbi import StreamingViterbi

# The text SentencePiece emits when decoding the unknown token.
_UNKNOWN_TEXT = " ⁇ "
_IDS_PER_SLICE = 2**18
_MAX_CACHE_BYTES = 128 * 2**20
# Pre-tokenization patterns, finest first: split before spaces and between a word and its comma, period or newline;
# split only before spaces; do not split. The first pattern that splits no vocabulary piece is used.
_SEGMENT_PATTERNS = (
    r"\n| *[^ ][^ .,\n]*(?:(?<![a-z])[.,][^ .,\n]*)*| +",
    " *[^ ]+| +",
    "(?s).+",
)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text and add the ``ids``, ``n_tokens`` and ``round_trip`` columns.

    ``ids`` holds the model's token ids, without BOS or EOS tokens. ``round_trip`` is true if they decode to exactly
    the original text. It is false if normalization changes the text or the text contains U+2581, which is treated as
    a space. An empty text has no ids. A null text has null ids and 0 tokens. Rows are encoded independently,
    including duplicates.
    """
    broadcast_codec = broadcast_model(
        docs.sparkSession, (Encoder(model), Decoder(model))
    )

    def encode_texts(texts: list[bytes | None]) -> pa.Array:
        encoder, decoder = broadcast_codec.value
        ids = encoder.encode(
            [None if text is None else text.decode(errors="replace") for text in texts]
        )
        round_trip = [
            text is None or decoded.encode() == text
            for text, decoded in zip(texts, decoder.decode(ids))
        ]
        token_counts = pc.list_value_length(ids).fill_null(0)
        return pa.StructArray.from_arrays(
            [ids, token_counts, pa.array(round_trip)], ["ids", "n_tokens", "round_trip"]
        )

    return Corpus(docs).with_fields(
        map_texts(encode_texts, "ids array<int>, n_tokens long, round_trip boolean")
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control tokens are skipped, null and out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    decoder = Decoder(model)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy(), _IDS_PER_SLICE
            ):
                yield pa.array(decoder.decode(batch[row_slice]), pa.string())

    return F.arrow_udf(decode_ids, "string")(ids)


class Encoder:
    """Normalizes texts and tokenizes them with a streaming Viterbi search.

    If no piece crosses a word boundary, all paths converge before every word, so each distinct word is searched once
    and its ids are cached. A BPE model never merges user-defined pieces such as chat markers, so those are split out
    first by leftmost-longest match. A unigram model includes them in the search.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown_id = model.unknown_id
        self._viterbi = StreamingViterbi(model)
        # Only precompiled normalization rules are delegated to the sentencepiece library.
        self._rules = (
            SentencePieceProcessor(model_proto=model.serialized)
            if model.has_rule_table
            else None
        )
        self._whole = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.is_bpe and piece.kind == PieceType.USER_DEFINED
        }
        self._whole_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._whole, key=len, reverse=True)))})"
        )
        piece_texts = [
            piece.text
            for piece in model.pieces
            if piece.is_text and piece.text not in self._whole
        ]
        self._stretches = next(
            pattern
            for pattern in map(re.compile, _SEGMENT_PATTERNS)
            if all(map(pattern.fullmatch, piece_texts))
        )
        self._known = BoundedCache(self._packed_ids, _MAX_CACHE_BYTES)

    def encode(self, texts: Sequence[str | None]) -> pa.Array:
        ids = [self._ids(text or "") for text in texts]
        return build_list_array(
            np.concatenate(ids), map(len, ids), [text is None for text in texts]
        )

    def _ids(self, text: str) -> np.ndarray:
        segments = self._cut(self._normalize(text))
        ids = np.frombuffer(b"".join(map(self._known.__getitem__, segments)), np.intc)
        # Collapse consecutive unknown tokens into one.
        is_unknown = ids == self._unknown_id
        return (
            ids[np.r_[True, ~(is_unknown[1:] & is_unknown[:-1])]]
            if is_unknown.any()
            else ids
        )

    def _normalize(self, text: str) -> str:
        if self._rules is not None:
            return self._rules.normalize(text).replace(SPACE_MARK, " ")
        if self._model.squeezes_spaces:
            text = " ".join(filter(None, text.split(" "))).rstrip(" " + SPACE_MARK)
        return (
            " " + text if text and self._model.adds_leading_space else text
        ).replace(SPACE_MARK, " ")

    def _cut(self, text: str) -> Iterable[str]:
        parts = self._whole_pattern.split(text) if self._whole else [text]
        return chain.from_iterable(
            [part] if part in self._whole else self._stretches.findall(part)
            for part in parts
        )

    def _packed_ids(self, segment: str) -> bytes:
        return array(
            "i",
            (
                [self._whole[segment]]
                if segment in self._whole
                else self._viterbi.stream(segment)
            ),
        ).tobytes()


class Decoder:
    def __init__(self, model: PieceModel):
        surfaces = [
            piece.text.encode() if piece.is_text else b"" for piece in model.pieces
        ]
        strips_space = model.adds_leading_space or model.squeezes_spaces
        self._sheds_space = np.array(
            [strips_space and surface.startswith(b" ") for surface in surfaces]
        )
        surfaces[model.unknown_id] = _UNKNOWN_TEXT.encode()
        for byte, piece_id in model.byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._unknown_id = model.unknown_id
        self._visible = np.array(list(map(bool, surfaces)))

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        text_bytes = pc.binary_join(
            build_list_array(self._surfaces.take(ids), lengths, id_lists.is_null()), b""
        ).to_pylist()
        # The leading space added during encoding is in the first non-control piece.
        visible_indices = np.flatnonzero(self._visible[ids])
        strip_flags = np.r_[self._sheds_space[ids[visible_indices]], False][
            np.searchsorted(visible_indices, np.cumsum(lengths) - lengths)
        ]
        texts = zip(text_bytes, strip_flags.tolist())
        return [
            None if data is None else data[strip_space:].decode(errors="replace")
            for data, strip_space in texts
        ]
