"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker. Parsed pieces use regular spaces instead.
SPACE_MARK = "▁"

# Protobuf field numbers for the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, in that order.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_RULE_TABLE, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @property
    def is_text(self) -> bool:
        """Whether the piece represents literal text."""
        return self.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    adds_leading_space: bool
    squeezes_spaces: bool
    has_rule_table: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> PieceModel:
        """Load a local model file. Defaults to :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized unigram or BPE model.

        Models with unused pieces or whitespace as a suffix are rejected because they would be encoded incorrectly.
        """
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, value in _iter_protobuf_fields(serialized):
            if field_number == _PIECE:
                piece_fields = dict(_iter_protobuf_fields(value))
                (score,) = struct.unpack("<f", piece_fields.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(
                        piece_fields[_TEXT].decode().replace(SPACE_MARK, " "),
                        score,
                        PieceType(piece_fields.get(_KIND, 1)),
                    )
                )
            elif field_number in (_TRAINER, _NORMALIZER):
                (trainer_spec if field_number == _TRAINER else normalizer_spec).update(
                    _iter_protobuf_fields(value)
                )
        algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
        has_unused = any(piece.kind == PieceType.UNUSED for piece in pieces)
        if (
            algorithm not in (_UNIGRAM, _BPE)
            or has_unused
            or trainer_spec.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and no unused pieces are supported"
            )
        return cls(
            pieces=tuple(pieces),
            is_bpe=algorithm == _BPE,
            adds_leading_space=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            has_rule_table=bool(normalizer_spec.get(_RULE_TABLE)),
            serialized=serialized,
        )

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )

    @property
    def byte_ids(self) -> dict[int, int]:
        """Piece ids by byte value, used for out-of-vocabulary characters. Empty if the model has no byte fallback."""
        return {
            int(text[1:-1], 16): piece_id
            for piece_id, (text, _, kind) in enumerate(self.pieces)
            if kind == PieceType.BYTE
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] >= 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
