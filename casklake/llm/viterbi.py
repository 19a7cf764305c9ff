"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece model.

Each character boundary stores a backpointer: the last piece of the best path that ends there. A later piece can
start only at the last few boundaries, limited by the maximum piece length. Once the paths to all of those converge
on one boundary, nothing before it can change, so those token ids are emitted and dropped from the window.

For a unigram model, the best path has the highest total score. The scores of a BPE model are merge ranks, so
maximizing their sum would give different ids than the model was trained with. However, a sequence of pieces is the
BPE encoding of a text if and only if BPE encodes each adjacent pair as that same pair (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). For BPE the search therefore allows only those transitions, and the single
remaining path is the model's own encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice

from casklake.llm.piece_model import PieceType, PieceModel
from casklake.llm.tasks import BoundedCache

# A lattice edge: (length, piece index, token ids, score). In a backpointer, the score is the cumulative path score.
Edge = tuple[int, int, tuple[int, ...], float]

# Index of the empty piece, a sentinel for the start of the text and for characters that never merge.
_NO_PIECE = 0
_START_EDGE: Edge = (0, _NO_PIECE, (), 0.0)
# Windows are cached for prefixes up to this length, since there are far fewer distinct prefixes than distinct words.
_PREFIX_LENGTH = 7
# How far an out-of-vocabulary character scores below the lowest-scoring piece, as defined by SentencePiece.
_UNKNOWN_PENALTY = 10.0
# The score SentencePiece gives a user-defined piece in a unigram model, so that it outranks every learned piece.
_USER_DEFINED_SCORE = -0.1
_MAX_CACHE_BYTES = 32 * 2**20


class StreamingViterbi:
    def __init__(self, model: PieceModel):
        self._texts = ["", *(piece.text for piece in model.pieces)]
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._edges = {
            piece.text: (
                len(piece.text),
                token_id + 1,
                (token_id,),
                self._scores.get(piece.text, _USER_DEFINED_SCORE),
            )
            for token_id, piece in enumerate(model.pieces)
            if piece.is_text
        }
        self._beginnings = {
            text[:length] for text in self._edges for length in range(len(text))
        } | {""}
        self._longest = max(map(len, self._edges), default=1)
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._unknown_id = model.unknown_id
        self._byte_ids = model.byte_ids
        self._is_bpe = model.is_bpe
        self._steps = BoundedCache(self._step, _MAX_CACHE_BYTES)
        self._transitions = BoundedCache(self._stay_apart, _MAX_CACHE_BYTES)
        self._openings = BoundedCache(self._open, _MAX_CACHE_BYTES)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of normalized text once no later character can change them."""
        steps = self._steps
        select_edge = self._allowed_edge if self._is_bpe else self._best_edge
        characters = iter(characters)
        flush_threshold = self._longest
        partial_piece, *window = self._openings[
            "".join(islice(characters, _PREFIX_LENGTH))
        ]
        for character in characters:
            partial_piece, edges = steps[partial_piece + character]
            window.append(select_edge(window, edges))
            if len(window) > flush_threshold:
                convergence_point = _find_convergence_point(window, len(partial_piece))
                yield from _backtrack_path(window, convergence_point)
                del window[:convergence_point]
                # Paths may not converge within a run of one repeated character. Back off to keep the runtime linear.
                flush_threshold = max(self._longest, 2 * len(window))
        yield from _backtrack_path(window, len(window) - 1)

    def _open(self, prefix: str) -> tuple:
        """Return the state after reading a text's prefix, as ``(partial_piece, *window)``."""
        if not prefix:
            return "", _START_EDGE
        partial_piece, *window = self._openings[prefix[:-1]]
        partial_piece, edges = self._steps[partial_piece + prefix[-1]]
        return (
            partial_piece,
            *window,
            (self._allowed_edge if self._is_bpe else self._best_edge)(window, edges),
        )

    def _step(self, context: str) -> tuple[str, list[Edge]]:
        """Return the longest suffix of ``context`` that can extend to a piece, and its suffixes' edges, longest first."""
        suffixes = [context[start:] for start in range(len(context) + 1)]
        edges = [self._edges[suffix] for suffix in suffixes if suffix in self._edges]
        if (last_char := context[-1]) not in self._edges:
            token_ids = (
                [self._byte_ids[byte] for byte in last_char.encode()]
                if self._byte_ids
                else [self._unknown_id]
            )
            edges.append((1, _NO_PIECE, tuple(token_ids), self._unknown_score))
        return next(suffix for suffix in suffixes if suffix in self._beginnings), edges

    def _best_edge(self, window: list[Edge], edges: list[Edge]) -> Edge:
        length, piece_idx, token_ids, score = max(
            edges, key=lambda edge: window[-edge[0]][3] + edge[3]
        )
        return length, piece_idx, token_ids, window[-length][3] + score

    def _allowed_edge(self, window: list[Edge], edges: list[Edge]) -> Edge:
        """Return the edge with a valid BPE transition. Exactly one is valid, so the last edge needs no check."""
        last_edge = edges[-1]
        transitions = self._transitions
        n_pieces = len(self._texts)
        for edge in edges:
            if (
                edge is last_edge
                or transitions[window[-edge[0]][1] * n_pieces + edge[1]]
            ):
                break
        return edge

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether BPE (highest score first, then leftmost) encodes two concatenated pieces as the same pair."""
        pieces = [
            self._texts[piece_idx] for piece_idx in divmod(pair_key, len(self._texts))
        ]
        symbols = list("".join(pieces))
        get_score = self._scores.get
        merge_scores = [
            get_score(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del merge_scores[merge_idx]
            for i in range(
                max(merge_idx - 1, 0), min(merge_idx + 1, len(merge_scores))
            ):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols == [piece for piece in pieces if piece]


def _find_convergence_point(window: list[Edge], lookback: int) -> int:
    """Return the latest boundary shared by the paths to the last ``lookback`` + 1 boundaries."""
    frontier = set(range(len(window) - 1 - lookback, len(window)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - window[latest][0])
    return frontier.pop()


def _backtrack_path(window: list[Edge], boundary: int) -> list[int]:
    reversed_ids = []
    while boundary:
        length, _, token_ids, _ = window[boundary]
        reversed_ids += token_ids[::-1]
        boundary -= length
    return reversed_ids[::-1]
