"""Path length per robot and time range, computed from per-block partial aggregates.

Only steps with both endpoints inside a range count. A partial path holds the totals for one time
block and its first and last samples, which is all that merging needs. Partial paths can therefore
be persisted, and a late-arriving sample only requires its own block to be recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.geometry import length
from wakeline.functions.ticks import tick_to_block
from wakeline.operators.steps import with_step
from wakeline.plans.ranges import RangeIndex
from wakeline.sources.tables import SAMPLE_COLUMNS

ENDPOINT_FIELDS = ("time", "x", "y")


def compute_partial_paths(
    samples: DataFrame, ranges: DataFrame, keys: Sequence[str] = ("interval_id",)
) -> DataFrame:
    """Compute one partial path per range, robot and non-empty block. ``keys`` identify a range."""
    index = RangeIndex(ranges.select(*keys, "start_time", "end_time"))
    steps = with_step(
        index.narrow(samples).select(*SAMPLE_COLUMNS, tick_to_block().alias("block"))
    )
    in_range_length = when(col("prev_ts") >= col("start_time"), col("step_length"))
    return (
        index.join(steps)
        .groupBy(*keys, "robot_id", "block")
        .agg(
            count("*").alias("samples"),
            zeroifnull(F.sum(in_range_length)).alias("distance"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            *[
                min_by(f"{axis}_coord", "timestamp").alias(f"first_{axis}")
                for axis in "xy"
            ],
            *[
                max_by(f"{axis}_coord", "timestamp").alias(f"last_{axis}")
                for axis in "xy"
            ],
        )
    )


def coarsen_partial_paths(partial_paths: DataFrame, bits: int) -> DataFrame:
    """Roll up every ``2**bits`` blocks into one partial path per interval and robot."""
    group_key = ["interval_id", "robot_id", "block"]
    return (
        _add_boundary_distances(
            partial_paths.withColumn("block", shiftright("block", bits)), *group_key
        )
        .groupBy(group_key)
        .agg(
            *[F.sum(name).alias(name) for name in ("samples", "distance")],
            *[
                min_by(f"first_{field}", "first_time").alias(f"first_{field}")
                for field in ENDPOINT_FIELDS
            ],
            *[
                max_by(f"last_{field}", "last_time").alias(f"last_{field}")
                for field in ENDPOINT_FIELDS
            ],
        )
    )


def merge_partial_paths(
    partial_paths: DataFrame, keys: Sequence[str] = ("interval_id",)
) -> DataFrame:
    """Merge partial paths into a sample count, path totals and ``avg_speed`` per range and robot.

    Speed is path length divided by the ticks from the first sample to the last, and is null for a
    single sample. It is not a mean of step speeds and does not use the duration of the range.
    """
    return (
        _add_boundary_distances(partial_paths, *keys, "robot_id")
        .groupBy(*keys, "robot_id")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("distance").alias("total_distance"),
            (F.max("last_time") - F.min("first_time")).alias("total_secs"),
        )
        .withColumn("avg_speed", try_divide("total_distance", "total_secs"))
    )


def compute_range_speeds(
    samples: DataFrame, ranges: DataFrame, keys: Sequence[str] = ("interval_id",)
) -> DataFrame:
    """Compute path totals and average speed for each range and each robot with samples in it."""
    return merge_partial_paths(compute_partial_paths(samples, ranges, keys), keys)


def _add_boundary_distances(partial_paths: DataFrame, *keys: str) -> DataFrame:
    """Add the step from the previous partial path to each partial path's distance."""
    window = Window.partitionBy(*keys).orderBy("block", "first_time")
    boundary_distance = length(
        *[col(f"first_{axis}") - lag(f"last_{axis}").over(window) for axis in "xy"]
    )
    return partial_paths.withColumn(
        "distance", col("distance") + coalesce(boundary_distance, lit(0.0))
    )
