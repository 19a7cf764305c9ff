"""Vectorized word tokenization of a batch of texts, using byte offsets and hashes instead of strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from casklake.llm.arrays import GOLDEN_GAMMA, expand_counts, find_true_runs, mix64

# Word byte classes, applied after lowercasing A-Z: anything but ASCII whitespace, or digits, a-z and non-ASCII bytes.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_CELL_BYTES = 8


class TokenizedTexts:
    """Texts split into words: maximal runs of ``byte_pattern``, with A-Z lowercased. A null text has no words.

    ``data`` holds the concatenated, newline-terminated texts, and ``offsets`` their start positions. ``starts``,
    ``ends`` and ``owners`` give each word's byte range and text index, and ``counts`` each text's word count.
    """

    def __init__(self, texts: Sequence[bytes | None], byte_pattern: bytes):
        texts = [text or b"" for text in texts]
        self._pattern = re.compile(byte_pattern + b"+")
        self.data = b"\n".join([*texts, b"\n" * _CELL_BYTES]).lower()
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        is_word_byte = bytes(
            bool(self._pattern.match(bytes([byte]))) for byte in range(256)
        )
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data.translate(is_word_byte), bool)
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        word_idx, chunk_idx = expand_counts(
            (self.ends - self.starts + _CELL_BYTES - 1) // _CELL_BYTES
        )
        chunk_starts = self.starts[word_idx] + _CELL_BYTES * chunk_idx
        remaining_bytes = (self.ends[word_idx] - chunk_starts).astype(np.uint64)
        chunks = np.ndarray(
            len(self.data) - _CELL_BYTES + 1, "<u8", self.data, strides=1
        )[chunk_starts]
        chunks <<= 8 * (_CELL_BYTES - np.minimum(remaining_bytes, _CELL_BYTES))
        return np.add.reduceat(
            mix64(chunks + remaining_bytes * GOLDEN_GAMMA),
            np.flatnonzero(chunk_idx == 0),
        )

    def whole_windows(self, window_size: int) -> np.ndarray:
        """Return a mask of the sliding windows of ``window_size`` words that fall within a single text."""
        end_text_idx = self.owners[window_size - 1 :]
        return self.owners[: len(end_text_idx)] == end_text_idx

    def spell(self, start_idx: int, n_words: int) -> bytes:
        """Return ``n_words`` consecutive words from ``start_idx``, joined by spaces."""
        return b" ".join(
            self._pattern.findall(
                self.data, self.starts[start_idx], self.ends[start_idx + n_words - 1]
            )
        )

    def byte_spans(
        self, start_idx: np.ndarray, end_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to start and end byte offsets, relative to the text that contains them."""
        text_offsets = self.offsets[self.owners[start_idx]]
        return (self.starts[start_idx] - text_offsets).astype(np.int32), (
            self.ends[end_idx - 1] - text_offsets
        ).astype(np.int32)
