"""Anomaly detection on per-minute motion features, relative to the whole fleet."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit, sqrt

from wakeline.models.minutes import compute_minute_features
from wakeline.plans.scratch import checkpoint

FEATURES = ("avg_speed", "straightness", "top_speed")

# Relative standard deviations and correlation eigenvalues below this are floating-point noise.
EPSILON = 1e-12


def detect_motion_anomalies(samples: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each minute by Mahalanobis distance from the mean and flag those above ``threshold``.

    The score and flag are null if the covariance is singular, as the distance is then undefined.
    """
    minutes = checkpoint(compute_minute_features(samples))
    scored = minutes.withColumn(
        "score", _mahalanobis_distance(*_compute_mean_and_covariance(minutes))
    )
    return scored.withColumn("is_anomaly", col("score") > threshold)


def _compute_mean_and_covariance(minutes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance of the features in a single aggregation."""
    means, upper_triangle = minutes.agg(
        array(*map(avg, FEATURES)),
        array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(FEATURES, 2)]
        ),
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[np.triu_indices(len(FEATURES))] = np.array(upper_triangle, dtype=float)
    return np.array(means, dtype=float), covariance + np.triu(covariance, 1).T


def _mahalanobis_distance(mean: np.ndarray, covariance: np.ndarray) -> Column:
    null_distance = lit(None).cast("double")
    stddev = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and (stddev > EPSILON * np.abs(mean)).all()):
        return null_distance
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues.min() < EPSILON:
        return null_distance
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddev
    centred = [
        col(name) - feature_mean for name, feature_mean in zip(FEATURES, mean.tolist())
    ]
    whitened = [
        sum(feature * w for feature, w in zip(centred, row))
        for row in whitening.tolist()
    ]
    return sqrt(sum(component * component for component in whitened))
