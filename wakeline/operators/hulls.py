"""Convex hulls of robot tracks.

The hull of partial hulls equals the full hull, so vertices are selected map-side, and then per
robot and time chunk of about twelve days. Only vertices are shuffled. Each robot's remaining
vertices form an upper and a lower arc. An arc too large for one task, as when a robot drives in
circles, is split at the point farthest from its chord. That point is a true hull vertex, so the
two halves can be measured independently.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    max_by,
    shiftright,
    struct,
    xxhash64,
)

from wakeline.operators.splitting import split_top_down
from wakeline.plans.batches import get_group_bounds, flag_group_starts, map_groups
from wakeline.plans.joins import skew_safe_join, with_join_hint, with_group_aggregates
from wakeline.plans.scratch import checkpoint, spool, temporary_spools

CHUNK_BITS = 20
MAX_ARC_POINTS = 1_000_000
POSITION_COLUMNS = ["x_coord", "y_coord"]
CHUNK_KEY = ["robot_id", "stretch"]
ARC_KEY = ["robot_id", "side", "arc"]
VERTEX_SCHEMA = "robot_id long, stretch long, x_coord double, y_coord double"
ARC_SCHEMA = (
    "robot_id long, bulge double, length double, y_min double, y_max double,"
    " from_x double, from_y double, to_x double, to_y double"
)


@temporary_spools()
def track_hulls(samples: DataFrame, max_arc_points: int = MAX_ARC_POINTS) -> DataFrame:
    """Return each robot's convex hull area, hull perimeter and bounding box area."""
    chunk = shiftright("timestamp", CHUNK_BITS).alias("stretch")
    points = samples.select("robot_id", chunk, *POSITION_COLUMNS)
    vertices = points.mapInPandas(_find_vertices_per_batch, VERTEX_SCHEMA)
    vertices = spool(
        map_groups(
            vertices, CHUNK_KEY, POSITION_COLUMNS, _find_hull_vertices, VERTEX_SCHEMA
        ).drop("stretch")
    )
    arc_points = vertices.withColumns(
        {"side": explode(lit([1, -1])), "arc": lit(0).cast("long")}
    )
    arcs = map_groups(
        _split_long_arcs(arc_points, max_arc_points),
        ARC_KEY,
        POSITION_COLUMNS,
        _measure,
        ARC_SCHEMA,
    )
    return checkpoint(_aggregate_arcs(arcs))


def _split_long_arcs(points: DataFrame, max_points: int) -> DataFrame:
    position = struct(*POSITION_COLUMNS)
    endpoints = F.min(position).alias("left"), F.max(position).alias("right")
    arcs = points.groupBy(ARC_KEY).agg(count("*").alias("points"), *endpoints)
    long_arcs = checkpoint(arcs.where(col("points") > max_points))
    if not (num_long_arcs := long_arcs.count()):
        return points

    left = col("left")
    right = col("right")
    pivot = col("pivot")
    long_arc_points = skew_safe_join(
        points, long_arcs, ARC_KEY, "x_coord", table_rows=num_long_arcs
    )
    farthest_point = max_by(position, _chord_cross_product(left, right)).alias("pivot")
    chords = [
        struct(a.alias("a"), b.alias("b")) for a, b in ((left, pivot), (pivot, right))
    ]
    a, b = col("a"), col("b")
    halves = (
        with_group_aggregates(long_arc_points, ARC_KEY, "x_coord", farthest_point)
        .select(*points.columns, inline(array(*chords)))
        .where(
            (position == a)
            | (position == b)
            | position.between(a, b) & (_chord_cross_product(a, b) > 0)
        )
        .withColumn("arc", xxhash64(a, b))
    )
    split_arcs = _split_long_arcs(
        spool(halves.select(*points.columns).distinct()), max_points
    )
    return points.join(
        with_join_hint(long_arcs, num_long_arcs), ARC_KEY, "left_anti"
    ).unionByName(split_arcs)


def _chord_cross_product(a: Column, b: Column) -> Column:
    """Return a point's signed distance outside the chord from a to b, times the chord's length."""
    dx, dy = (b[axis] - a[axis] for axis in POSITION_COLUMNS)
    x, y = (col(axis) - a[axis] for axis in POSITION_COLUMNS)
    return col("side") * (dx * y - dy * x)


def _aggregate_arcs(arcs: DataFrame) -> DataFrame:
    """Aggregate arcs per robot. Fan triangulation from its first vertex keeps products small."""
    origin = F.min(struct("from_x", "from_y")).over(Window.partitionBy("robot_id"))
    (ax, ay), (bx, by) = (
        [col(f"{endpoint}_{axis}") - col(f"origin.from_{axis}") for axis in "xy"]
        for endpoint in ("from", "to")
    )
    hull_area = F.sum(col("bulge") + F.abs(ax * by - bx * ay) / 2)
    box_area = (F.max("to_x") - F.min("from_x")) * (F.max("y_max") - F.min("y_min"))
    return (
        arcs.withColumn("origin", origin)
        .groupBy("robot_id")
        .agg(least(hull_area, box_area), F.sum("length"), box_area)
        .toDF("robot_id", "hull_area", "hull_perimeter", "box_area")
    )


def _find_vertices_per_batch(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sort_order = np.lexsort(
            [frame[name] for name in reversed(CHUNK_KEY + POSITION_COLUMNS)]
        )
        yield _find_hull_vertices(frame.iloc[sort_order])


def _find_hull_vertices(points: pd.DataFrame) -> pd.DataFrame:
    is_start = flag_group_starts(points, CHUNK_KEY)
    return points[
        _compute_half_hull(points, is_start, side=1)
        | _compute_half_hull(points, is_start, side=-1)
    ]


def _compute_half_hull(
    points: pd.DataFrame, is_start: np.ndarray, side: int | np.ndarray
) -> np.ndarray:
    """Flag each group's upper (1) or lower (-1) hull with Quickhull. Expects x, y sort order."""
    x = points["x_coord"].to_numpy()
    y = side * points["y_coord"].to_numpy()

    def cross_product(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (x[b] - x[a]) * (y[row] - y[a]) - (y[b] - y[a]) * (x[row] - x[a])

    return split_top_down(is_start, cross_product, 0.0)


def _measure(points: pd.DataFrame) -> pd.DataFrame:
    """Return each arc's endpoints, length, y range and ``bulge`` (area between arc and chord)."""
    is_start = flag_group_starts(points, ARC_KEY)
    (first, last), arc_ids = get_group_bounds(is_start), np.cumsum(is_start) - 1
    xs, ys = points[POSITION_COLUMNS].to_numpy().T
    x = xs - xs[first][arc_ids]
    y = ys - ys[first][arc_ids]

    hull_indices = np.flatnonzero(
        _compute_half_hull(points, is_start, points["side"].to_numpy())
    )
    is_edge = ~is_start[hull_indices[1:]]
    a = hull_indices[:-1][is_edge]
    b = hull_indices[1:][is_edge]
    return pd.DataFrame(
        {
            "robot_id": points["robot_id"].to_numpy()[first],
            "bulge": np.bincount(
                arc_ids[a], np.abs(x[a] * y[b] - x[b] * y[a]) / 2, len(first)
            ),
            "length": np.bincount(
                arc_ids[a], np.hypot(x[b] - x[a], y[b] - y[a]), len(first)
            ),
            "y_min": np.minimum.reduceat(ys, first),
            "y_max": np.maximum.reduceat(ys, first),
            **{
                "from_x": xs[first],
                "from_y": ys[first],
                "to_x": xs[last],
                "to_y": ys[last],
            },
        }
    )
