"""Cluster the fleet's per-minute features into motion modes with k-means.

Outliers make the features heavy-tailed, so a single k-means run often ends in a poor local optimum.
Spark therefore seeds and runs many initialisations in parallel over all minutes, aggregating by
start and cluster. Only centroids and costs are collected, and the lowest-cost solution is kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    log,
    min_by,
    pmod,
    stddev_pop,
    struct,
    var_pop,
    xxhash64,
)

from wakeline.functions.geometry import is_finite, squared_length
from wakeline.models.minutes import MINUTE_KEY, compute_minute_features
from wakeline.plans.scratch import checkpoint

FEATURES = ["avg_speed", "straightness"]

NUM_INITIALISATIONS = 24
# A run has converged once an iteration reduces the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-4
HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class MotionModes:
    """The ``mode_id`` assigned to each minute, and each mode's centroid and size."""

    minutes: DataFrame
    centres: DataFrame


def cluster_motion_modes(
    samples: DataFrame, count: int = 4, seed: int = 0
) -> MotionModes:
    """Cluster the minutes into ``count`` modes, numbered by ascending average speed.

    Fewer modes are returned only if there are fewer than ``count`` distinct feature vectors.
    """
    minutes = checkpoint(
        compute_minute_features(samples).select(*MINUTE_KEY, *FEATURES)
    )
    training = minutes.filter(is_finite(col("avg_speed")))
    features = _standardise_features(training)
    centroids = _run_lloyd_iterations(
        training, features, _initialise_centroids(training, features, count, seed)
    )

    assigned = minutes.withColumn("cluster", _nearest_centroid(features, centroids))
    by_speed = sorted(
        assigned.groupBy("cluster").avg("avg_speed").collect(), key=lambda r: r[::-1]
    )
    cluster_order = lit([row.cluster for row in by_speed]).cast("array<long>")
    labelled = assigned.select(
        *minutes.columns,
        (array_position(cluster_order, col("cluster")) - 1).alias("mode_id"),
    )
    mode_summary = labelled.groupBy("mode_id").agg(
        *[avg(name).alias(name) for name in FEATURES], F.count("*").alias("minutes")
    )
    return MotionModes(labelled, mode_summary)


def _standardise_features(minutes: DataFrame) -> list[Column]:
    moments = minutes.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]


def _initialise_centroids(
    minutes: DataFrame, features: list[Column], count: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means runs that share each data pass."""
    row_hash = xxhash64(*MINUTE_KEY, lit(seed)).alias("lot")
    points = minutes.select(row_hash, features[0].alias("x"), features[1].alias("y"))
    centroids = _seed_kmeans_plus_plus(points, count)
    if not centroids.size:
        return np.zeros((1, len(features)))

    costs = np.full(NUM_INITIALISATIONS, np.inf)
    active_starts = np.arange(NUM_INITIALISATIONS)
    while len(active_starts):
        clusters = _with_centroid_distances(points, centroids, active_starts).groupBy(
            "start", "cluster"
        )
        means = centroids.copy()
        new_costs = np.zeros(NUM_INITIALISATIONS)
        for row in sorted(clusters.agg(avg("x"), avg("y"), F.sum("gap")).collect()):
            means[row.start, row.cluster] = row[2:4]
            new_costs[row.start] += row[4]
        is_improving = (
            new_costs[active_starts]
            < (1 - CONVERGENCE_TOLERANCE) * costs[active_starts]
        )
        costs[active_starts] = new_costs[active_starts]
        active_starts = active_starts[is_improving & (new_costs[active_starts] > 0)]
        centroids[active_starts] = means[active_starts]
    return centroids[costs.argmin()]


def _run_lloyd_iterations(
    minutes: DataFrame, features: list[Column], centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on all minutes, stopping early if a step would empty a cluster."""
    means, _, cost = _summarise_clusters(
        minutes, features, [_nearest_centroid(features, centroids)]
    )
    while cost > 0:
        new_means, _, new_cost = _summarise_clusters(
            minutes, features, [_nearest_centroid(features, means)]
        )
        if len(new_means) < len(means):
            break
        if new_cost >= (1 - CONVERGENCE_TOLERANCE) * cost:
            return means
        centroids = means
        means = new_means
        cost = new_cost
    return centroids


def _nearest_centroid(features: list[Column], centroids: np.ndarray) -> Column:
    sq_dists = array(
        *[
            squared_length(features[0] - x, features[1] - y)
            for x, y in centroids.tolist()
        ]
    )
    return array_position(sq_dists, array_min(sq_dists))


def _summarise_clusters(
    minutes: DataFrame, features: list[Column], group_keys: list[Column]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's mean and size, and the total within-cluster sum of squares."""
    inertia = F.count("*") * (var_pop(features[0]) + var_pop(features[1]))
    groups = (
        minutes.groupBy(*group_keys)
        .agg(*map(avg, features), F.count("*"), inertia)
        .collect()
    )
    summary = np.array(sorted(row[len(group_keys) :] for row in groups)).reshape(-1, 4)
    return summary[:, :2], summary[:, 2], summary[:, 3].sum()


def _seed_kmeans_plus_plus(points: DataFrame, count: int) -> np.ndarray:
    """Pick k-means++ centroids for each start by sampling points weighted by squared distance."""
    centroids = np.zeros((NUM_INITIALISATIONS, 0, 2))
    for i in range(count):
        uniform = (
            pmod(xxhash64("lot", "start", lit(i)), lit(HASH_RANGE)) + 0.5
        ) / HASH_RANGE
        weighted_sample = min_by(struct("x", "y"), -log(uniform) / col("gap"))
        candidates = _with_centroid_distances(
            points, centroids, np.arange(NUM_INITIALISATIONS)
        ).filter(col("gap") > 0)
        sampled = sorted(candidates.groupBy("start").agg(weighted_sample).collect())
        if len(sampled) < NUM_INITIALISATIONS:
            break
        centroids = np.concatenate(
            [centroids, [[tuple(centroid)] for _, centroid in sampled]], axis=1
        )
    return centroids


def _with_centroid_distances(
    points: DataFrame, centroids: np.ndarray, starts: np.ndarray
) -> DataFrame:
    """Return one row per point and ``start``, with its nearest ``cluster``.

    ``gap`` is the squared distance to that cluster's centroid, or 1 if there are no centroids yet.
    """
    clusters = range(centroids.shape[1])
    coords = {
        f"{axis}{n}": centroids[starts, n, i]
        for n in clusters
        for i, axis in enumerate("xy")
    }
    centroid_table = points.sparkSession.createDataFrame(
        pa.table({"start": starts, **coords})
    )
    sq_dists = [
        squared_length(*(col(a) - col(f"{a}{n}") for a in "xy")) for n in clusters
    ]
    sq_dists = array(*(sq_dists or [lit(1.0)]))
    nearest = {
        "gap": array_min(sq_dists),
        "cluster": array_position(sq_dists, array_min(sq_dists)) - 1,
    }
    return points.crossJoin(broadcast(centroid_table)).withColumns(nearest)
