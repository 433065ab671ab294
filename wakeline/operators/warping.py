"""Per-minute path similarity using dynamic time warping (DTW) to allow for timing differences."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    pandas_udf,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType

from wakeline.functions.ticks import MINUTE, period_start
from wakeline.operators.watchlist import PAIR_KEY, resolve_requests, join_pairs_on_tick


def compute_path_similarity(
    samples: DataFrame, robots: DataFrame, watch_pairs: DataFrame
) -> DataFrame:
    """Return each watched pair's DTW distance for every minute in which both robots have samples."""
    requests = resolve_requests(watch_pairs, robots)
    path = sort_array(collect_list(struct("timestamp", "x_coord", "y_coord")))
    minute_paths = (
        samples.groupBy(
            "robot_id", period_start("timestamp", MINUTE).alias("minute_start")
        )
        .agg(path["x_coord"].alias("xs"), path["y_coord"].alias("ys"))
        .withColumnRenamed("minute_start", "timestamp")
    )
    path_pairs = join_pairs_on_tick(
        minute_paths, requests.select(PAIR_KEY), {"xs": "other_xs", "ys": "other_ys"}
    )
    distances = path_pairs.select(
        *PAIR_KEY,
        col("timestamp").alias("minute_start"),
        array(size("xs"), size("other_xs")).cast("array<long>").alias("sizes"),
        pandas_udf(warp_distance, DoubleType())(
            "xs", "ys", "other_xs", "other_ys"
        ).alias("warp"),
    )
    robot_a_idx = col("swapped").cast("int")
    return distances.join(requests, PAIR_KEY).select(
        "pair_id",
        "minute_start",
        get("sizes", robot_a_idx).alias("samples_a"),
        get("sizes", 1 - robot_a_idx).alias("samples_b"),
        col("warp").alias("warp_distance"),
    )


def warp_distance(
    xs: pd.Series, ys: pd.Series, other_xs: pd.Series, other_ys: pd.Series
) -> pd.Series:
    """Compute DTW distances (minimum total distance over all alignments) for a batch of path pairs."""
    paths, lengths = _pad_paths(xs, ys)
    other_paths, other_lengths = _pad_paths(other_xs, other_ys)
    result = np.empty(len(xs))
    prev_row = np.full((len(other_paths) + 1, len(xs)), np.inf)
    prev_row[0] = 0.0
    for prefix_length, point in enumerate(paths, start=1):
        cost = np.abs(other_paths - point)
        prev_row_min = np.minimum(prev_row[:-1], prev_row[1:])
        row = np.full_like(prev_row, np.inf)
        for column in range(len(other_paths)):
            row[column + 1] = cost[column] + np.minimum(
                prev_row_min[column], row[column]
            )
        finished = np.flatnonzero(lengths == prefix_length)
        result[finished] = row[other_lengths[finished], finished]
        prev_row = row
    return pd.Series(result)


def _pad_paths(xs: pd.Series, ys: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded complex matrix with one path per column, and the unpadded lengths."""
    lengths = xs.map(len).to_numpy()
    points = np.zeros((len(lengths), lengths.max()), dtype=complex)
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    points[valid_mask] = np.concatenate(xs.to_list()) + 1j * np.concatenate(
        ys.to_list()
    )
    return np.ascontiguousarray(points.T), lengths
