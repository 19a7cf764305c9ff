"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The automaton follows Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in which each node has a
failure link. When the next character has no edge, longest-match-first would emit some pieces from the text read so
far and continue with the remaining suffix. The failure link points to the node for that suffix and stores the number
of pieces emitted. No character is read twice.
"""

from __future__ import annotations

import os
import struct
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.llm.corpus import Corpus
from casklake.llm.piece_model import PieceType, PieceModel
from casklake.llm.tasks import BoundedCache, map_texts, broadcast_model

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# WordPiece tokenizers treat each Unicode punctuation mark and ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(f"[{_PUNCTUATION}]|[^{_PUNCTUATION}]+")
_WORD_START, _WORD_MIDDLE, _NOWHERE = 0, 1, -1


@dataclass(frozen=True)
class WordPieceVocabulary:
    """A vocabulary of word-initial (``opening``) and continuation (``continuing``) pieces."""

    opening: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_marked(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> WordPieceVocabulary:
        """Build a vocabulary from pieces, treating those that start with ``prefix`` as continuation pieces."""
        pieces = set(filter(None, pieces))
        prefixed = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(pieces - prefixed),
            frozenset(piece.removeprefix(prefix) for piece in prefixed),
        )

    @classmethod
    def load(cls, path: str | os.PathLike) -> WordPieceVocabulary:
        """Load a local vocabulary file with one piece per line and continuation pieces prefixed with ``##``."""
        return cls.from_marked(Path(path).read_text(encoding="utf-8").split("\n"))

    @classmethod
    def from_piece_model(cls, model: PieceModel) -> WordPieceVocabulary:
        """Convert a SentencePiece model. Pieces with a leading space can start a word, as can single characters."""
        texts = {
            piece.text
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL and " " not in piece.text[1:]
        }
        continuing = {text for text in texts if not text.startswith(" ")}
        opening = {text[1:] for text in texts - continuing} | {
            text for text in continuing if len(text) == 1
        }
        return cls(frozenset(opening - {""}), frozenset(continuing))


def count_tokens(
    docs: DataFrame, vocabulary: WordPieceVocabulary, lower_case: bool = False
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, computed over the full text of each document.

    Words are split on whitespace, and each punctuation mark is a separate word. Words of any length are tokenized by
    greedy longest match. If no piece matches at some position, the word is unknown and counts as one token.
    Null and empty texts have zero counts. Each row is counted independently, including duplicates.
    """
    broadcast_cache = broadcast_model(
        docs.sparkSession, BoundedCache(LongestMatchAutomaton(vocabulary).packed_counts)
    )

    def compute_counts(texts: list[bytes | None]) -> list[tuple]:
        get_counts = broadcast_cache.value.__getitem__
        totals = []
        for data in texts:
            text = (data or b"").decode(errors="replace")
            packed = b"".join(
                map(get_counts, (text.lower() if lower_case else text).split())
            )
            counts = np.frombuffer(packed, "<i4")
            totals.append(
                tuple(
                    counts[field :: len(COUNT_COLUMNS)].sum()
                    for field in range(len(COUNT_COLUMNS))
                )
            )
        return totals

    return Corpus(docs).with_fields(
        map_texts(compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS))
    )


def aggregate_token_counts(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Sum the output of :func:`count_tokens` per group and add ``tokens_per_word``. Null keys form their own group."""
    totals = counts.groupBy(*group_by).agg(
        F.count("*").alias("n_docs"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return totals.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))


class LongestMatchAutomaton:
    def __init__(self, vocabulary: WordPieceVocabulary):
        self._edges: list[dict[str, int]] = [{}, {}]
        roots = (
            (_WORD_START, vocabulary.opening),
            (_WORD_MIDDLE, vocabulary.continuing),
        )
        terminal_nodes = {
            self._insert(root, piece) for root, pieces in roots for piece in pieces
        }

        self._failures, self._popped = [_NOWHERE] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque([_WORD_START, _WORD_MIDDLE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failures[node], self._popped[node] = _WORD_MIDDLE, 1
                elif self._failures[parent] != _NOWHERE:
                    self._failures[node], n_pieces = self._read(
                        self._failures[parent], character
                    )
                    self._popped[node] = self._popped[parent] + n_pieces

    def pieces_in(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if the word is unknown."""
        node, n_pieces = self._read(_WORD_START, word)
        while node not in (_WORD_MIDDLE, _NOWHERE):
            node, n_pieces = self._failures[node], n_pieces + self._popped[node]
        return n_pieces if node == _WORD_MIDDLE else None

    def packed_counts(self, text: str) -> bytes:
        """Return the :data:`COUNT_COLUMNS` values, packed as 32-bit integers, for text that contains no whitespace."""
        piece_counts = [
            self.pieces_in(word)
            for word in ([text] if text.isalnum() else _WORD_PATTERN.findall(text))
        ]
        return struct.pack(
            "<3i",
            len(piece_counts),
            sum(n or 1 for n in piece_counts),
            piece_counts.count(None),
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _read(self, node: int, characters: str) -> tuple[int, int]:
        """Consume the characters and return the resulting node and the number of pieces emitted."""
        edges, n_pieces = self._edges, 0
        for character in characters:
            while character not in edges[node]:
                node, n_pieces = self._failures[node], n_pieces + self._popped[node]
                if node == _NOWHERE:
                    return _NOWHERE, 0
            node = edges[node][character]
        return node, n_pieces
