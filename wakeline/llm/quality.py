"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over document-level statistics. High-quality text clusters tightly and
low-quality text deviates from it in many directions, so the classes are not linearly separable.
Training uses all labelled rows: Spark aggregates their moments, and only those reach the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col, posexplode

from wakeline.llm.arrays import matrix_to_list_array, list_sums, list_array_to_matrix
from wakeline.llm.labels import sigmoid, clean_labels
from wakeline.llm.words import (
    Words,
    deduplicate_per_text,
    map_texts,
    hash_skipgrams,
    encode_utf8,
)
from wakeline.plans.scratch import checkpoint

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "wordless_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
)
# Byte classes to count: uppercase letters, digits, prose punctuation, symbols and newlines.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
IS_WORD_START = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
# Added to the denominator of every ratio to avoid extreme values for very short texts.
RATIO_SMOOTHING = 4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    ``whitening`` is the precomputed inverse Cholesky factor of its covariance.
    """

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def factorised(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "Gaussian":
        """Build a Gaussian from a class's mean, covariance and prior probability."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with Gaussians for low quality (label 0) and high quality (label 1)."""

    junk: Gaussian
    good: Gaussian

    def score(self, statistics: str | Column) -> Column:
        """Return the probability of label 1, given a column produced by ``text_statistics``."""

        def compute_posterior(column: pa.Array) -> pa.Array:
            features = list_array_to_matrix(column)
            log_odds = self.good.log_density(features) - self.junk.log_density(features)
            return pa.array(sigmoid(log_odds))

        return arrow_udf(compute_posterior, "double")(statistics)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.2,
) -> DataFrame:
    """Train on ``labels`` (doc_id, label) and return ``doc_id`` and ``score`` for every document.

    Texts are read once, in full. Null texts are scored as empty, and identical texts get the same
    score. Rows with a null ID are scored but excluded from training; duplicate rows are each scored
    and each count in training. Other columns are ignored. If either class has no examples, every
    score is the smoothed prior of label 1 (0.5 with no examples at all). Empty input produces empty
    output.
    """
    features = checkpoint(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )
    model = fit_quality(
        features.join(clean_labels(labels), "doc_id"), pooling, shrinkage
    )
    return features.select("doc_id", model.score("statistics").alias("score"))


def text_statistics(text: str | Column) -> Column:
    """Compute a text's ``STATISTICS``: log-scaled sizes, then arcsine-square-root ratios."""
    return map_texts(_compute_statistics, "array<double>", text)


def fit_quality(examples: DataFrame, pooling: float, shrinkage: float) -> QualityModel:
    """Fit one Gaussian per class to rows of ``statistics`` and ``label``.

    Each covariance is blended with the pooled covariance by ``pooling``, then shrunk towards the
    diagonal of the overall covariance by ``shrinkage``. This keeps it invertible at any sample size.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    moments = _compute_moments(examples)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return QualityModel(
            *[Gaussian.factorised(zero_mean, identity, prior) for prior in priors]
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    shrinkage_target = np.diag(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4
    )
    blended = [(1 - pooling) * cov + pooling * pooled for cov in covariances]
    shrunk = [(1 - shrinkage) * cov + shrinkage * shrinkage_target for cov in blended]
    return QualityModel(*map(Gaussian.factorised, means, shrunk, priors))


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the vector (1, statistics) with itself for each label."""
    size = len(STATISTICS) + 1
    augmented = examples.select(
        "label", array_prepend("statistics", 1.0).alias("point")
    )
    sums = (
        augmented.select("label", "point", posexplode("point").alias("row", "value"))
        .groupBy("label", "row")
        .agg(*[F.sum(col("value") * col("point")[column]) for column in range(size)])
    )
    moments = np.zeros((2, size, size))
    for label, row, *values in sums.collect():
        moments[label, row] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    byte_classes = [text.translate(BYTE_TO_CLASS) for text in encode_utf8(texts)]
    uppercase, digits, punctuation, symbols, newlines = (
        np.array([text.count(class_id) for text in byte_classes])
        for class_id in range(len(BYTE_CLASSES))
    )
    words = Words.between_blanks(texts)
    hashes, text_idx = words.hashes(), words.owners()
    word_bytes = list_sums(words.lengths, words.bounds)

    def scale_ratio(count: np.ndarray, total: np.ndarray = words.counts) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + RATIO_SMOOTHING)))

    def count_duplicate_ngrams(n: int) -> np.ndarray:
        ngrams = hash_skipgrams(hashes, range(n))
        valid_idx = np.flatnonzero(text_idx[: len(ngrams)] == text_idx[n - 1 :])
        _, offsets = deduplicate_per_text(
            ngrams[valid_idx], text_idx[valid_idx], len(texts)
        )
        return np.maximum(words.counts - n + 1, 0) - np.diff(offsets)

    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    statistics = {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(word_bytes / np.maximum(words.counts, 1)),
        "words_per_line": np.log1p(words.counts / (newlines + 1)),
        "capitals": scale_ratio(uppercase, word_bytes),
        "digits": scale_ratio(digits, word_bytes),
        "stops": scale_ratio(punctuation, word_bytes),
        "symbols": scale_ratio(symbols, word_bytes),
        "short_words": scale_ratio(list_sums(words.lengths <= 3, words.bounds)),
        "wordless_words": scale_ratio(
            list_sums(~IS_WORD_START[words.beginnings(1)], words.bounds)
        ),
        "doubled_words": scale_ratio(
            np.bincount(text_idx[1:][is_adjacent_repeat], minlength=len(texts))
        ),
        "repeated_words": scale_ratio(count_duplicate_ngrams(1)),
        "repeated_phrases": scale_ratio(count_duplicate_ngrams(3)),
    }
    return matrix_to_list_array(
        np.column_stack([statistics[name] for name in STATISTICS])
    )
