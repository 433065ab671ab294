"""Robot speed metrics for the target intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from wakeline.functions.speed import SLOW_CM_PER_SEC, slow_flag, speed_text
from wakeline.functions.ticks import MINUTE, shift_tick
from wakeline.operators.intervals import join_segments_to_intervals
from wakeline.operators.paths import compute_range_speeds
from wakeline.operators.register import select_robot_names
from wakeline.plans.joins import estimate_narrow_row_count, salted_join

RANKING_DECIMALS = 9
QUANTILE_ACCURACY = 1000


def build_speed_grid(
    speeds: DataFrame,
    robots: DataFrame,
    intervals: DataFrame,
    slow_threshold: float = SLOW_CM_PER_SEC,
) -> DataFrame:
    """Lay measured speeds out as exactly one flagged row per interval and registered robot.

    The report is defined to have all those rows. The intervals are broadcast if they measure small
    enough; otherwise robots are dealt into lanes, so that neither table has to fit in memory.
    """
    interval_labels = intervals.select("interval_id", "event_type")
    grid = salted_join(
        select_robot_names(robots),
        interval_labels,
        [],
        estimate_narrow_row_count(interval_labels, "event_type"),
    )
    return grid.join(speeds, ["interval_id", "robot_id"], "left").select(
        "interval_id",
        "event_type",
        "robot_id",
        "robot_name",
        "avg_speed",
        slow_flag(col("avg_speed"), slow_threshold).alias("is_slower"),
    )


def interval_speeds(
    samples: DataFrame,
    robots: DataFrame,
    intervals: DataFrame,
    slow_threshold: float = SLOW_CM_PER_SEC,
) -> DataFrame:
    """Every registered robot's average speed in every interval, by interval and robot id.

    With fewer than two samples the speed is null; a robot that stood still has speed 0.
    """
    grid = build_speed_grid(
        compute_range_speeds(samples, intervals), robots, intervals, slow_threshold
    )
    return grid.orderBy("interval_id", "robot_id").drop("robot_id")


def compute_path_totals(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute distance and duration per interval and robot. Unlike speeds, these are additive."""
    speeds = compute_range_speeds(samples, intervals).filter(isnotnull("avg_speed"))
    return speeds.select("interval_id", "robot_id", "total_distance", "total_secs")


def speed_report(speeds: DataFrame) -> DataFrame:
    """Format interval ids and speeds as strings, preserving row order."""
    formatted_columns = {
        "interval_id": col("interval_id").cast("string"),
        "avg_speed": speed_text(col("avg_speed")),
    }
    return speeds.withColumns(formatted_columns)


def find_slowest_robots(
    samples: DataFrame, robots: DataFrame, intervals: DataFrame, top_n: int = 5
) -> DataFrame:
    """The ``count`` slowest registered robots of each interval.

    Speeds are compared to nine decimals, so that the order of additions cannot break a tie. Spark
    keeps the leaders of each partition before it brings an interval's rows together.
    """
    rank_window = Window.partitionBy("interval_id").orderBy(
        F.round("avg_speed", RANKING_DECIMALS), "robot_id"
    )
    return (
        compute_range_speeds(samples, intervals)
        .filter(isnotnull("avg_speed"))
        .join(select_robot_names(robots), "robot_id")
        .withColumn("slow_rank", row_number().over(rank_window))
        .filter(col("slow_rank") <= top_n)
        .select(
            "interval_id",
            col("slow_rank").cast("long"),
            "robot_id",
            "robot_name",
            "avg_speed",
        )
    )


def compare_speed_around_intervals(
    samples: DataFrame, intervals: DataFrame, margin_secs: int = MINUTE
) -> DataFrame:
    """Compute each robot's speed just before, during and just after each interval."""
    start = col("start_time")
    end = col("end_time")
    phases = {
        "speed_before": (shift_tick("start_time", -margin_secs), start),
        "speed_during": (start, end),
        "speed_after": (end, shift_tick("end_time", margin_secs)),
    }
    bounds = [
        struct(
            lit(phase).alias("phase"), first.alias("start_time"), last.alias("end_time")
        )
        for phase, (first, last) in enumerate(phases.values())
    ]
    ranges = intervals.filter(start <= end).select(
        "interval_id", inline(array(*bounds))
    )
    pivot_columns = [
        F.max(when(col("phase") == phase, col("avg_speed"))).alias(name)
        for phase, name in enumerate(phases)
    ]
    return (
        compute_range_speeds(samples, ranges, ["interval_id", "phase"])
        .groupBy("interval_id", "robot_id")
        .agg(*pivot_columns)
        .filter(isnotnull("speed_during"))
        .join(intervals, "interval_id")
        .select("interval_id", "robot_id", "event_type", *phases)
    )


def event_type_speeds(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate fleet movement per event type, counting a segment once even if intervals overlap.

    Within an event type, a segment is assigned to the earliest-starting interval that contains it:
    the one whose predecessors all end before the segment does. This avoids a deduplication step.
    """
    event_window = Window.partitionBy("event_type")
    preceding_window = event_window.orderBy("start_time", "interval_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranges = intervals.withColumns(
        {
            "label_id": F.min("interval_id").over(event_window),
            "taken_to": F.max("end_time").over(preceding_window),
        }
    )
    totals = (
        join_segments_to_intervals(samples, ranges, ["label_id", "taken_to"])
        .filter(isnull("taken_to") | (col("timestamp") > col("taken_to")))
        .groupBy("label_id")
        .agg(
            count("*").alias("segments"),
            count_distinct("robot_id").alias("robot_count"),
            F.sum("step_length").alias("total_distance"),
            F.sum("secs").alias("total_secs"),
        )
    )
    event_types = ranges.filter("interval_id = label_id").select(
        "label_id", "event_type"
    )
    return (
        event_types.join(totals, "label_id", "left")
        .drop("label_id")
        .fillna(0)
        .withColumn("avg_speed", try_divide("total_distance", "total_secs"))
    )


def compute_speed_quantiles(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 step speeds per interval, within 0.1% rank error."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("speed", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        join_segments_to_intervals(samples, intervals)
        .groupBy("interval_id")
        .agg(
            count("*").alias("segments"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
