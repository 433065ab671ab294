"""Joins and aggregates over target intervals. Bounds are inclusive; reversed intervals are empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    max_by,
    min_by,
    xxhash64,
)

from wakeline.functions.geometry import grid_cell, length
from wakeline.functions.ticks import MINUTE, shift_tick
from wakeline.operators.extents import bounding_box, replace_id_with_name
from wakeline.operators.steps import build_segments
from wakeline.plans.ranges import RangeIndex
from wakeline.sources.tables import SAMPLE_COLUMNS

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def build_interval_index(
    intervals: DataFrame, columns: Sequence[str] = ("interval_id",)
) -> RangeIndex:
    """Build a range-join index that adds the interval bounds and ``columns`` to matching rows."""
    return RangeIndex(intervals.select(*columns, "start_time", "end_time"))


def join_samples_to_intervals(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each sample to every interval that contains it."""
    interval_columns = ["interval_id", "event_type"]
    return (
        build_interval_index(intervals, interval_columns)
        .join(samples)
        .select(*interval_columns, *SAMPLE_COLUMNS)
    )


def join_segments_to_intervals(
    samples: DataFrame,
    intervals: DataFrame,
    interval_columns: Sequence[str] = ("interval_id",),
) -> DataFrame:
    """Join each segment to every interval that contains both its endpoints."""
    index = build_interval_index(intervals, interval_columns)
    return index.join(build_segments(index.narrow(samples))).filter(
        "prev_ts >= start_time"
    )


def compute_interval_extents(
    samples: DataFrame, robots: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Each registered robot's bounding box and net displacement within each interval."""
    deltas = [
        max_by(c, "timestamp") - min_by(c, "timestamp") for c in ("x_coord", "y_coord")
    ]
    extents = (
        build_interval_index(intervals)
        .join(samples)
        .groupBy("interval_id", "robot_id")
        .agg(
            count("*").alias("samples"),
            *bounding_box(),
            length(*deltas).alias("displacement"),
        )
    )
    return replace_id_with_name(extents, robots).select(
        "interval_id", "robot_name", *extents.columns[2:]
    )


def get_positions_at_start(
    samples: DataFrame, intervals: DataFrame, max_age_secs: int = MINUTE
) -> DataFrame:
    """Return each robot's latest sample as of each interval start, at most ``max_age_secs`` old."""
    lookback = intervals.select(
        "interval_id",
        shift_tick("start_time", -max_age_secs).alias("start_time"),
        col("start_time").alias("end_time"),
    )
    return (
        build_interval_index(lookback)
        .join(samples)
        .groupBy("interval_id", "robot_id")
        .agg(
            *[
                max_by(c, "timestamp").alias(c)
                for c in ("timestamp", "x_coord", "y_coord")
            ],
            F.min(col("end_time") - col("timestamp")).alias("age_secs"),
        )
    )


def estimate_area_covered(
    samples: DataFrame, intervals: DataFrame, cell_cm: float = 1.0
) -> DataFrame:
    """Return the sample count and approximate distinct cell and robot counts per interval."""

    def estimate_distinct_count(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, SKETCH_BITS))

    binned_samples = samples.select("robot_id", "timestamp", *grid_cell(cell_cm))
    totals = (
        build_interval_index(intervals)
        .join(binned_samples)
        .groupBy("interval_id")
        .agg(
            count("*").alias("samples"),
            estimate_distinct_count(xxhash64("cell_x", "cell_y")).alias(
                "cells_covered"
            ),
            estimate_distinct_count(col("robot_id")).alias("robot_count"),
        )
    )
    return intervals.select("interval_id").join(totals, "interval_id", "left").fillna(0)
