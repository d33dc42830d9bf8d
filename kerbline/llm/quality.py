"""Document quality scoring with regularised quadratic discriminant analysis of text statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance and
towards the identity (Friedman, "Regularized Discriminant Analysis", 1989). Both shrinkage
parameters are selected by cross-validation on the training examples.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import count_values, to_list_array
from kerbline.llm.examples import sample_labelled_documents
from kerbline.llm.shingles import build_shingle_sets
from kerbline.llm.texts import WordBatch, map_texts

# RE2 patterns for word types. The fraction of a text's words matching each one is a feature.
WORD_TYPE_PATTERNS = {
    "short": r"^\pL{1,3}$",
    "shouted": r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    "numeric": r"\pN",
    "letterless": r"^\PL+$",
    "decorated": r"[^\pL\pN\pM]{2}$",
    "sentence_end": r"[\pL\pN][.!?]$",
}
STATISTICS = (
    "words",
    "word_length",
    *WORD_TYPE_PATTERNS,
    "line_breaks",
    "stutter",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
)

_POOLING_GRID = (0.01, 0.1, 0.3, 0.6, 0.9)
_RIDGE_GRID = (0.001, 0.01, 0.1, 0.3)
_CV_FOLDS = 5
# Pseudo-count added to each ratio's denominator to smooth the noisy ratios of short texts.
_PRIOR_WORDS = 4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text, applying log1p to sizes and arcsine square root to ratios."""
    words, n_texts = WordBatch.of(texts), len(texts)
    type_counts = [
        words.total(pc.match_substring_regex(words.vocabulary, pattern).to_numpy(False))
        for pattern in WORD_TYPE_PATTERNS.values()
    ]
    line_breaks = pc.count_substring(texts, "\n").to_numpy()

    stride = max(len(words.vocabulary), 1)
    word_keys = words.rows * stride + words.ids
    adjacent_repeats = np.bincount(
        words.rows[1:], word_keys[1:] == word_keys[:-1], n_texts
    )
    unique_keys, frequencies = count_values(word_keys)
    repeats = np.bincount(unique_keys // stride, frequencies - 1, n_texts)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, unique_keys // stride, frequencies - 1)
    unique_trigrams = np.bincount(build_shingle_sets(words, 3)[0], minlength=n_texts)
    trigram_repeats = np.maximum(words.counts - 2 - unique_trigrams, 0)

    counts = np.stack(
        [
            *type_counts,
            line_breaks,
            adjacent_repeats,
            repeats,
            max_repeats,
            trigram_repeats,
        ],
        axis=1,
    )
    ratios = np.minimum(counts / (words.counts[:, None] + _PRIOR_WORDS), 1)
    n_chars = words.total(pc.utf8_length(words.vocabulary).to_numpy())
    sizes = np.stack([words.counts, n_chars / np.maximum(words.counts, 1)], axis=1)
    return np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class _Gaussian:
    """A per-class Gaussian. ``whitener`` is its covariance's precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_weight + np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for poor and good documents."""

    poor: _Gaussian
    good: _Gaussian

    @classmethod
    def estimate(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, ridge: float
    ) -> QualityModel:
        """Fit both classes. If either has no examples, they differ only in their smoothed priors."""
        by_class = [features[labels == label] for label in (0, 1)]
        n_features = features.shape[1]
        weights = [np.log(len(samples) + 1) for samples in by_class]
        if not all(map(len, by_class)):
            return cls(
                *(
                    _Gaussian(np.zeros(n_features), np.eye(n_features), weight)
                    for weight in weights
                )
            )
        covariances = [np.cov(samples, rowvar=False, bias=True) for samples in by_class]
        pooled = np.average(covariances, axis=0, weights=list(map(len, by_class)))
        # The identity in standardised units, with a variance floor for constant features.
        identity = np.diag(features.var(axis=0) + 1e-3)
        gaussians = []
        for samples, covariance, weight in zip(by_class, covariances, weights):
            shrunk = (1 - pooling) * covariance + pooling * pooled
            factor = np.linalg.cholesky((1 - ridge) * shrunk + ridge * identity)
            gaussians.append(
                _Gaussian(samples.mean(axis=0), np.linalg.inv(factor), weight)
            )
        return cls(*gaussians)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column) -> Column:
        """Score whole texts from 0 (poor) to 1 (good). Null is treated as empty text."""
        return map_texts(
            text,
            lambda texts: pa.array(self.probability(compute_text_statistics(texts))),
            "double",
        )


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> QualityModel:
    """Fit a model on the ``text`` of documents whose ``label`` is 1 (good) or 0 (poor).

    ``sample_labelled_documents`` selects at most ``max_examples``, and only their features are
    collected to the driver. With no training examples, every text scores 0.5.
    """
    n_features = len(STATISTICS)

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(), np.full(len(texts), n_features)
        )

    examples = sample_labelled_documents(documents, labels, max_examples).select(
        F.xxhash64("text").alias("order"),
        map_texts(F.col("text"), extract_features, "array<double>").alias("point"),
        "label",
    )
    table = examples.toArrow().sort_by("order")
    features = pc.list_flatten(table["point"]).to_numpy().reshape(-1, n_features)
    classes = table["label"].to_numpy()
    return QualityModel.estimate(
        features, classes, *choose_shrinkage(features, classes)
    )


def choose_shrinkage(features: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the pooling and ridge parameters to minimise cross-validated squared error."""
    folds = [np.arange(len(labels)) % _CV_FOLDS == fold for fold in range(_CV_FOLDS)]

    def compute_cv_error(shrinkage: tuple[float, float]) -> float:
        total = 0.0
        for held_out in folds:
            model = QualityModel.estimate(
                features[~held_out], labels[~held_out], *shrinkage
            )
            total += np.square(
                model.probability(features[held_out]) - labels[held_out]
            ).sum()
        return total

    return min(product(_POOLING_GRID, _RIDGE_GRID), key=compute_cv_error)
