"""Train a toxicity lexicon and its logistic calibration curve from labelled documents.

Spark counts the toxic and clean examples that contain each word and stem. Long texts contain nearly every word, so
an example counts towards a term only if the term is frequent enough relative to the text's length. A term is added to
the lexicon if its toxic rate is high and statistically significant. The curve is then fitted on leave-one-out
weights, which exclude each example from its own counts. Otherwise a toxic example's label would leak into the weights
of its rare words, and the curve would be calibrated to more matches than unseen documents have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.llm.folding import normalize_words
from casklake.llm.tasks import map_texts
from casklake.llm.toxicity import (
    DEFAULT_EXCEPTIONS,
    ToxicityModel,
    compute_root_density,
    compute_lexicon_features,
)
from casklake.operators.frames import union_all_by_name
from casklake.sources.scratch import materialized

_STEM_LETTERS = 5
_MAX_TERM_LETTERS = 64
# An example counts towards a term only if the term occurs at least once per this many words.
_WORDS_PER_OCCURRENCE = 1000
# Minimum lift of a term's toxic rate, as a fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.4
# Minimum log-likelihood ratio of a term's toxic rate against the base rate.
_MIN_EVIDENCE = 5.0
_PRIOR_EXAMPLES = 2
_LENGTH_POWERS = (0.5, 0.75, 1.0)
_RIDGE_PENALTY = 0.02
_NEWTON_STEPS = 50


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = DEFAULT_EXCEPTIONS,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, joined on ``doc_id`` to ``labels`` with a 0/1 ``toxic`` column.

    Samples at most ``max_examples`` labelled ids by hash and keeps the top ``max_terms`` terms. Labels with a null
    id or value are ignored, and ids with conflicting labels are toxic. Examples are deduplicated, and null text is
    treated as empty. If either class has no examples, the lexicon is empty and nothing is classified as toxic.
    """
    exceptions = tuple(exceptions)
    with materialized(
        _sample_training_examples(docs, labels, max_examples)
    ) as examples:
        base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return ToxicityModel({}, exceptions)
        terms = _select_predictive_terms(examples, base_rate, max_terms)

        def get_weights(column: str) -> dict[str, float]:
            return {row.term: row[column] for row in terms if row[column] > 0}

        def featurize_class(is_toxic: bool, column: str) -> DataFrame:
            features = compute_lexicon_features(
                docs.sparkSession, get_weights(column), exceptions
            ).alias("found")
            return examples.filter(F.col("toxic") == is_toxic).select("toxic", features)

        # Safe to collect to the driver: three values per row, for at most max_examples examples.
        leave_one_out_df = union_all_by_name(
            [
                featurize_class(True, "without_toxic"),
                featurize_class(False, "without_clean"),
            ]
        )
        feature_table = leave_one_out_df.select(
            "toxic", "found.weight", "found.n_words"
        ).toArrow()
    sorted_table = feature_table.sort_by(
        [(name, "ascending") for name in feature_table.column_names]
    )
    curve_params = _fit_logistic_curve(
        *(column.to_numpy() for column in sorted_table.columns)
    )
    return ToxicityModel(get_weights("weight"), exceptions, *curve_params)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts. The limit bounds the broadcast join, which filters the documents before any shuffle."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(
        max_examples
    )
    texts = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.select("text", "toxic").distinct()


def _select_predictive_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list:
    """Return the top terms with their ``weight`` and leave-one-out weights ``without_toxic`` and ``without_clean``."""

    def extract_terms(text: bytes | None) -> list[str]:
        words = normalize_words((text or b"").decode(errors="replace"))
        term_counts = Counter(
            words
            + [
                word[:_STEM_LETTERS] + "*"
                for word in words
                if len(word) >= _STEM_LETTERS
            ]
        )
        min_count = len(words) / _WORDS_PER_OCCURRENCE
        return [
            term
            for term, count in term_counts.items()
            if count >= min_count and len(term) <= _MAX_TERM_LETTERS
        ]

    def log_likelihood_ratio(n_toxic: Column, n_clean: Column) -> Column:
        def class_contribution(count: Column, rate: float) -> Column:
            return F.when(
                count > 0, count * F.log(count / (n_toxic + n_clean) / rate)
            ).otherwise(0.0)

        return class_contribution(n_toxic, base_rate) + class_contribution(
            n_clean, 1 - base_rate
        )

    def compute_weight(n_toxic: Column, n_clean: Column) -> Column:
        has_min_lift = (n_toxic > 1) & (
            n_toxic >= (base_rate + _MIN_LIFT * (1 - base_rate)) * (n_toxic + n_clean)
        )
        smoothed_rate = (n_toxic + _PRIOR_EXAMPLES * base_rate) / (
            n_toxic + n_clean + _PRIOR_EXAMPLES
        )
        return F.when(
            has_min_lift & (log_likelihood_ratio(n_toxic, n_clean) >= _MIN_EVIDENCE),
            smoothed_rate**2,
        ).otherwise(0.0)

    term = F.explode(
        map_texts(lambda texts: list(map(extract_terms, texts)), "array<string>")
    ).alias("term")
    counts = [
        F.count_if(F.col("toxic")).alias("toxic"),
        F.count_if(~F.col("toxic")).alias("clean"),
    ]
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    weights = {
        "weight": compute_weight(n_toxic, n_clean),
        "without_toxic": compute_weight(n_toxic - 1, n_clean),
        "without_clean": compute_weight(n_toxic, F.greatest(n_clean - 1, F.lit(0))),
    }
    weighted_df = (
        examples.select("toxic", term)
        .groupBy("term")
        .agg(*counts)
        .filter(n_toxic > 1)
        .withColumns(weights)
    )
    return (
        weighted_df.filter(F.col("without_clean") > 0)
        .orderBy(log_likelihood_ratio(n_toxic, n_clean).desc(), "term")
        .take(max_terms)
    )


def _fit_logistic_curve(
    labels: np.ndarray, weights: np.ndarray, n_words: np.ndarray
) -> tuple[float, float, float]:
    """Fit a ridge logistic regression per length power. Return the bias, slope and power with the lowest log loss."""

    def fit(power: float) -> tuple[float, ...]:
        features = np.c_[
            np.ones(len(labels)), compute_root_density(weights, n_words, power)
        ]
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probabilities = (1 + np.tanh(features @ coefs / 2)) / 2
            hessian = (
                features.T * (probabilities * (1 - probabilities))
            ) @ features + _RIDGE_PENALTY * np.eye(2)
            coefs -= np.linalg.solve(
                hessian, features.T @ (probabilities - labels) + _RIDGE_PENALTY * coefs
            )
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (features @ coefs)).sum(),
            *coefs.tolist(),
            power,
        )

    return min(map(fit, _LENGTH_POWERS))[1:]
