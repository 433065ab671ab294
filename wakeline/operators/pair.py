"""Proximity queries for two named robots: when, where and for how long they were close.

Both robots need a sample at the same tick; positions are not interpolated. An unknown name, or
the same name twice, produces no matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM, is_close
from wakeline.operators.regions import find_regions
from wakeline.operators.register import lookup_robot_ids
from wakeline.plans.runs import RunSpec, with_tick_spans

SWEEP_THRESHOLDS = (0.25, 0.5, 1.0, 2.0, 4.0)


def join_pair_samples(
    samples: DataFrame, first_id: int | None, second_id: int | None
) -> DataFrame:
    """Inner join two robots' samples on timestamp, returning both positions."""
    robot_id = col("robot_id")
    first_samples = samples.filter(robot_id == first_id).select(
        "timestamp", "x_coord", "y_coord"
    )
    second_samples = samples.filter(
        (robot_id == second_id) & (robot_id != first_id)
    ).select(
        "timestamp", col("x_coord").alias("other_x"), col("y_coord").alias("other_y")
    )
    return first_samples.join(second_samples, "timestamp")


def find_close_samples(
    samples: DataFrame,
    robots: DataFrame,
    name_a: str,
    name_b: str,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> DataFrame:
    """Return every tick at which the pair was close, with both positions."""
    return join_pair_samples(samples, *lookup_robot_ids(robots, name_a, name_b)).filter(
        is_close(threshold)
    )


def close_regions(close_samples: DataFrame) -> DataFrame:
    """Return each run of close ticks with the first robot's bounding box, ordered by start time."""
    return find_regions(close_samples, keys=[]).orderBy("region_start_time")


def close_duration(close_samples: DataFrame) -> DataFrame:
    """Return a single row with the total number of seconds the pair was close."""
    return close_samples.agg(
        count_distinct("timestamp").alias("total_close_duration_secs")
    )


def sweep_thresholds(
    samples: DataFrame,
    robots: DataFrame,
    name_a: str,
    name_b: str,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute total close time, region count and longest region duration for each threshold."""
    threshold = explode(lit(sorted({float(value) for value in thresholds}))).alias(
        "threshold"
    )
    pair_samples = join_pair_samples(samples, *lookup_robot_ids(robots, name_a, name_b))
    close_samples = pair_samples.select("*", threshold).filter(
        is_close(col("threshold"))
    )
    duration_secs = col("end_time") - col("start_time") + 1
    totals = (
        RunSpec(["threshold"])
        .find(with_tick_spans(close_samples))
        .groupBy("threshold")
        .agg(
            F.sum(duration_secs).alias("close_secs"),
            count("*").alias("region_count"),
            F.max(duration_secs).alias("longest_secs"),
        )
    )
    all_thresholds = samples.sparkSession.range(1, numPartitions=1).select(threshold)
    return all_thresholds.join(totals, "threshold", "left").fillna(0)
