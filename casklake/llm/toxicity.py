"""Toxicity scoring with a weighted lexicon, using single-pass Aho-Corasick matching and no shuffle."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.llm.corpus import Corpus
from casklake.llm.folding import AMBIGUOUS_I_OR_L, normalize_words
from casklake.llm.tasks import map_texts, broadcast_model

DEFAULT_THRESHOLD = 0.7
# Allowlist of benign English phrases containing a word that is offensive in other contexts.
DEFAULT_EXCEPTIONS = (
    "blue tit",
    "circus clown",
    "clown fish",
    "dumb bell",
    "dumb luck",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "moby dick",
    "pond scum",
    "pussy willow",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Smoothing constant added to every word count, so that one match does not saturate the score of a very short text.
_PRIOR_WORDS = 20
_TYPICAL_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the logistic parameters that convert its matches into a score.

    Each term in ``weights`` is a word or phrase. A trailing ``*`` makes it a prefix match. Matches contained in one of
    the ``exceptions`` are ignored. The score is the logistic function of ``bias + slope * sqrt(density)``, where
    density is the total matched weight divided by the normalized text length raised to ``length_power``.
    """

    weights: Mapping[str, float]
    exceptions: Iterable[str] = DEFAULT_EXCEPTIONS
    bias: float = -4.0
    slope: float = 5.0
    length_power: float = 0.75

    def score(self, weight: Column, n_words: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                -self.bias
                - self.slope * compute_root_density(weight, n_words, self.length_power)
            )
        )


def compute_root_density(weight, n_words, length_power: float):
    """Compute ``sqrt(density)``, the logistic model's only feature, from Spark columns or NumPy arrays."""
    return (weight / ((n_words + _PRIOR_WORDS) / _TYPICAL_WORDS) ** length_power) ** 0.5


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, along with the underlying ``n_words``, ``n_matches`` and matched ``weight``.

    Each text is scored as a whole. Null and empty texts get the same score as any text without matches. Each row is
    scored independently, including duplicates.
    """
    corpus = Corpus(docs)
    rows = corpus.rows.withColumn(
        "found",
        compute_lexicon_features(docs.sparkSession, model.weights, model.exceptions),
    )
    features = {
        name: F.col("found")[name] for name in ("n_words", "n_matches", "weight")
    }
    return corpus.unpack(
        rows,
        {"score": model.score(features["weight"], features["n_words"]), **features},
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    corpus = Corpus(docs)
    scored = score_toxicity(corpus.rows.select(corpus.doc_id, "*"), model)
    return corpus.unpack(scored.filter(F.col("score") < threshold))


def compute_lexicon_features(
    spark: SparkSession, weights: Mapping[str, float], exceptions: Iterable[str]
) -> Column:
    """Match the ``text`` column against a lexicon and return a struct of ``n_words``, ``n_matches`` and ``weight``."""
    broadcast_matcher = broadcast_model(spark, LexiconMatcher(weights, exceptions))

    def extract_features(texts: list[bytes | None]) -> Iterator[tuple]:
        for text in texts:
            words = normalize_words((text or b"").decode(errors="replace"))
            match_weights = broadcast_matcher.value.matched_weights(words)
            yield len(words), len(match_weights), sum(match_weights, 0.0)

    return map_texts(
        lambda texts: list(extract_features(texts)),
        "n_words long, n_matches long, weight double",
    )


class LexiconMatcher:
    """Match terms and exceptions with one automaton that treats i, l and ``AMBIGUOUS_I_OR_L`` as the same letter."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]):
        if not all(weight >= 0 for weight in weights.values()):
            raise ValueError("weights must not be negative")
        patterns = defaultdict(dict)
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            if words := normalize_words(term):
                pattern = " ".join(["", *words]) + ("" if term.endswith("*") else " ")
                patterns[_collapse_ambiguous_letters(pattern)][pattern] = weight
        self._automaton = ahocorasick.Automaton()
        for canonical_pattern, spellings in patterns.items():
            self._automaton.add_word(canonical_pattern, list(spellings.items()))
        self._automaton.make_automaton()

    def matched_weights(self, words: list[str]) -> list[float]:
        """Return the weight of each match in the normalized words, excluding matches contained in an exception.

        Overlapping matches are all counted.
        """
        text = " ".join(["", *words, ""])
        matches, exception_matches = [], []
        for end, spellings in (
            self._automaton.iter(_collapse_ambiguous_letters(text))
            if len(self._automaton)
            else ()
        ):
            for pattern, weight in spellings:
                start = end + 1 - len(pattern)
                if all(
                    char in (expected, AMBIGUOUS_I_OR_L)
                    for char, expected in zip(text[start : end + 1], pattern)
                ):
                    (exception_matches if weight is None else matches).append(
                        (start, end, weight)
                    )
                    break
        exception_matches.sort()
        exception_starts = [start for start, _, _ in exception_matches]
        max_ends = list(
            accumulate((end for _, end, _ in exception_matches), max, initial=-1)
        )
        return [
            weight
            for start, end, weight in matches
            if max_ends[bisect_right(exception_starts, start)] < end
        ]


def _collapse_ambiguous_letters(text: str) -> str:
    return text.replace("l", "i").replace(AMBIGUOUS_I_OR_L, "i")
