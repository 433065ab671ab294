"""Per-robot motion metrics: rolling speed, slow periods, acceleration and displacement."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
)

from wakeline.functions.geometry import distance, length, squared_length
from wakeline.functions.speed import SLOW_CM_PER_SEC, slow_flag
from wakeline.operators.steps import build_segments, build_step_pairs, with_neighbour
from wakeline.plans.blocks import block_window, drop_padding, with_margin
from wakeline.plans.runs import RunSpec
from wakeline.sources.tables import SAMPLE_COLUMNS, SAMPLE_KEY

DOUBLING_LAGS = (1, 2, 4, 8, 16, 32, 64)


def compute_rolling_speed(
    samples: DataFrame, window_secs: int = 30, slow_threshold: float = SLOW_CM_PER_SEC
) -> DataFrame:
    """Compute each sample's average speed over the preceding ``window_secs`` ticks.

    Step lengths are summed separately for each window. Subtracting cumulative sums would be
    cheaper, but rounding errors could alter speeds that are exactly zero or at the threshold.
    """
    padded = with_neighbour(
        with_margin(samples.select(*SAMPLE_COLUMNS), before=window_secs), "next", -1
    )
    window = block_window("robot_id").rangeBetween(-window_secs, -1)
    path_length = F.sum("onward_step").over(window)
    elapsed = col("timestamp") - F.min("timestamp").over(window)
    speeds = padded.withColumn(
        "onward_step", distance("next_x", "next_y", "x_coord", "y_coord")
    ).withColumns(
        {
            "window_samples": count("*").over(window) + 1,
            "avg_speed": path_length / elapsed,
        }
    )
    is_slower = slow_flag(col("avg_speed"), slow_threshold).alias("is_slower")
    return drop_padding(speeds).select(
        *SAMPLE_KEY, "window_samples", "avg_speed", is_slower
    )


def find_slow_periods(
    samples: DataFrame, min_secs: int = 10, slow_threshold: float = SLOW_CM_PER_SEC
) -> DataFrame:
    """Find runs of consecutive slow steps lasting at least ``min_secs``, with start positions."""
    slow_steps = (
        build_segments(samples)
        .filter(col("speed") < slow_threshold)
        .select(
            "robot_id",
            col("prev_ts").alias("start_time"),
            col("timestamp").alias("end_time"),
            lit(1).alias("steps"),
            col("step_length").alias("total_distance"),
            col("prev_x").alias("x_coord"),
            col("prev_y").alias("y_coord"),
        )
    )
    first_by_time = partial(min_by, ord="start_time")
    aggregates = {
        "steps": F.sum,
        "total_distance": F.sum,
        "x_coord": first_by_time,
        "y_coord": first_by_time,
    }
    return (
        RunSpec(["robot_id"], aggregates, max_step=0)
        .find(slow_steps)
        .filter(col("end_time") - col("start_time") >= min_secs)
        .withColumn("steps", col("steps") + 1)
        .withColumnRenamed("steps", "samples")
    )


def compute_turns_and_acceleration(samples: DataFrame) -> DataFrame:
    """Compute each robot's mean and maximum acceleration and count its turns over 90 degrees."""
    dx, dy, prev_dx, prev_dy = map(col, ("dx", "dy", "earlier_dx", "earlier_dy"))
    acceleration = length(dx - prev_dx, dy - prev_dy)
    return (
        build_step_pairs(samples)
        .groupBy("robot_id")
        .agg(
            count("*").alias("triples"),
            count_if(dx * prev_dx + dy * prev_dy < 0).alias("sharp_turns"),
            avg(acceleration).alias("mean_acceleration"),
            F.max(acceleration).alias("max_acceleration"),
        )
    )


def compute_mean_squared_displacement(
    samples: DataFrame, lags: Sequence[int] = DOUBLING_LAGS
) -> DataFrame:
    """Compute mean squared displacement per robot and lag, from samples exactly that lag apart.

    It grows quadratically with the lag for directed motion and linearly for a random walk. All
    lags share one shuffle and one sort.
    """

    def squared_displacement(lag: int) -> Column:
        lag_window = block_window("robot_id").rangeBetween(-lag, -lag)
        return squared_length(
            *[col(c) - F.max(c).over(lag_window) for c in ("x_coord", "y_coord")]
        )

    padded = with_margin(samples.select(*SAMPLE_COLUMNS), before=max(lags))
    displacements = padded.withColumns(
        {f"lag_{lag}": squared_displacement(lag) for lag in lags}
    )
    lag_aggregates = [
        struct(
            lit(lag).cast("long").alias("lag_secs"),
            count(f"lag_{lag}").alias("couples"),
            avg(f"lag_{lag}").alias("mean_squared"),
        )
        for lag in lags
    ]
    totals = (
        drop_padding(displacements)
        .groupBy("robot_id")
        .agg(array(*lag_aggregates).alias("lags"))
    )
    return totals.select("robot_id", inline("lags")).filter(col("couples") > 0)
