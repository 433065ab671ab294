"""Per-track coverage and data quality: summaries, gaps, interpolation and outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.geometry import distance
from wakeline.functions.speed import MAX_SPEED_CM_PER_SEC
from wakeline.functions.ticks import MINUTE, period_start
from wakeline.operators.register import select_robot_names
from wakeline.operators.steps import (
    build_segments,
    compute_sample_steps,
    with_neighbour,
    with_step,
)
from wakeline.plans.blocks import drop_padding, with_boundary_rows, with_margin
from wakeline.sources.tables import SAMPLE_COLUMNS, SAMPLE_KEY


def build_track_segments(samples: DataFrame) -> DataFrame:
    """Return the displacement, length and speed of each step between consecutive samples."""
    return build_segments(samples).select(
        *SAMPLE_KEY, "prev_ts", "dx", "dy", "step_length", "speed"
    )


def summarise_tracks(samples: DataFrame, robots: DataFrame) -> DataFrame:
    """Coverage, distance and overall speed of every registered robot, with or without samples."""
    elapsed = F.max("timestamp") - F.min("timestamp")
    total_distance = zeroifnull(F.sum("step_length"))
    totals = (
        compute_sample_steps(samples)
        .groupBy("robot_id")
        .agg(
            count("*").alias("samples"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            (elapsed + 1 - count("*")).alias("missing_ticks"),
            total_distance.alias("total_distance"),
            try_divide(total_distance, elapsed).alias("avg_speed"),
        )
    )
    return (
        select_robot_names(robots)
        .join(totals, "robot_id", "left")
        .fillna({"samples": 0})
    )


def roll_up_by_minute(samples: DataFrame) -> DataFrame:
    """Aggregate samples by robot and minute. A step counts towards the minute in which it ends."""
    return (
        compute_sample_steps(samples)
        .groupBy("robot_id", period_start("timestamp", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("samples"),
            avg("x_coord").alias("mean_x"),
            avg("y_coord").alias("mean_y"),
            max_by("x_coord", "timestamp").alias("last_x"),
            max_by("y_coord", "timestamp").alias("last_y"),
            zeroifnull(F.sum("step_length")).alias("total_distance"),
        )
    )


def find_track_gaps(samples: DataFrame) -> DataFrame:
    """Return each range of missing ticks within a track and the distance across the gap."""
    return (
        build_segments(samples)
        .filter(col("secs") > 1)
        .select(
            "robot_id",
            (col("prev_ts") + 1).alias("gap_start"),
            (col("timestamp") - 1).alias("gap_end"),
            (col("secs") - 1).alias("missing_ticks"),
            col("step_length").alias("jump_distance"),
        )
    )


def fill_short_gaps(samples: DataFrame, max_missing: int = 10) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_missing`` ticks, flagging added rows as ``filled``."""
    max_step_ticks = max_missing + 1
    steps = drop_padding(
        with_step(with_margin(samples.select(*SAMPLE_COLUMNS), before=max_step_ticks))
    )
    fill_count = when(
        col("secs").between(2, max_step_ticks), col("secs") - 1
    ).otherwise(0)
    ticks_back = col("ticks_back")

    def interpolate(axis: str) -> Column:
        end = col(f"{axis}_coord")
        interpolated = end - col(f"d{axis}") * ticks_back / col("secs")
        return when(ticks_back > 0, interpolated).otherwise(end).alias(f"{axis}_coord")

    return steps.withColumn("ticks_back", explode(sequence(fill_count, lit(0)))).select(
        "robot_id",
        (col("timestamp") - ticks_back).alias("timestamp"),
        interpolate("x"),
        interpolate("y"),
        (ticks_back > 0).alias("filled"),
    )


def detect_position_spikes(
    samples: DataFrame, max_speed: float = MAX_SPEED_CM_PER_SEC
) -> DataFrame:
    """Return samples whose incoming and outgoing speeds both exceed ``max_speed``, while the
    direct speed between their neighbours does not."""
    padded = with_boundary_rows(
        samples.select(*SAMPLE_COLUMNS), ["robot_id"], following=True
    )
    steps = drop_padding(with_neighbour(with_step(padded), "next", -1))

    def speed_to_next(tick_col: str, x_col: str, y_col: str) -> Column:
        return try_divide(
            distance("next_x", "next_y", x_col, y_col), col("next_ts") - col(tick_col)
        )

    speed_out = speed_to_next("timestamp", "x_coord", "y_coord")
    direct_speed = speed_to_next("prev_ts", "prev_x", "prev_y")
    return steps.filter(
        (col("speed") > max_speed)
        & (speed_out > max_speed)
        & (direct_speed <= max_speed)
    ).select(
        *SAMPLE_COLUMNS, col("speed").alias("speed_in"), speed_out.alias("speed_out")
    )
