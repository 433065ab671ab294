"""Queries about the target intervals."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.speed import SLOW_CM_PER_SEC
from wakeline.functions.ticks import MINUTE
from wakeline.jobs.analysis import publish_speed_report
from wakeline.operators import intervals, speeds
from wakeline.plans.scratch import new_scratch_path
from wakeline.queries.inputs import InputTables


def interval_speeds(
    spark: SparkSession, data_dir: str, slow_below: float = SLOW_CM_PER_SEC
) -> DataFrame:
    """Return each robot's average speed and slow flag per interval."""
    inputs = InputTables(spark, data_dir)
    return speeds.interval_speeds(
        inputs.samples, inputs.robots, inputs.intervals, slow_below
    )


def speed_report(
    spark: SparkSession,
    data_dir: str,
    slow_below: float = SLOW_CM_PER_SEC,
    output: str | None = None,
) -> DataFrame:
    """Publish the interval speeds as CSV with fixed labels and four decimal places."""
    output_dir = output or new_scratch_path(spark, "speed-report")
    return publish_speed_report(
        InputTables(spark, data_dir).store, output_dir, slow_below
    )


def interval_path_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each robot's observed travel distance and duration per interval."""
    inputs = InputTables(spark, data_dir)
    return speeds.compute_path_totals(inputs.samples, inputs.intervals)


def slowest_robots_per_interval(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the slowest robots in each interval."""
    inputs = InputTables(spark, data_dir)
    return speeds.find_slowest_robots(
        inputs.samples, inputs.robots, inputs.intervals, count
    )


def speed_around_intervals(
    spark: SparkSession, data_dir: str, margin_secs: int = MINUTE
) -> DataFrame:
    """Compare each robot's speed just before, during and just after each interval."""
    inputs = InputTables(spark, data_dir)
    return speeds.compare_speed_around_intervals(
        inputs.samples, inputs.intervals, margin_secs
    )


def event_type_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's speed per event type, without double-counting movement."""
    inputs = InputTables(spark, data_dir)
    return speeds.event_type_speeds(inputs.samples, inputs.intervals)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of step speed in each interval."""
    inputs = InputTables(spark, data_dir)
    return speeds.compute_speed_quantiles(inputs.samples, inputs.intervals)


def samples_in_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample to every interval that contains it."""
    inputs = InputTables(spark, data_dir)
    return intervals.join_samples_to_intervals(inputs.samples, inputs.intervals)


def interval_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each robot's bounding box and net displacement per interval."""
    inputs = InputTables(spark, data_dir)
    return intervals.compute_interval_extents(
        inputs.samples, inputs.robots, inputs.intervals
    )


def positions_at_interval_start(
    spark: SparkSession, data_dir: str, max_age_secs: int = MINUTE
) -> DataFrame:
    """Return each robot's last known position as of the start of each interval."""
    inputs = InputTables(spark, data_dir)
    return intervals.get_positions_at_start(
        inputs.samples, inputs.intervals, max_age_secs
    )


def approx_area_covered(
    spark: SparkSession, data_dir: str, cell_cm: float = 1.0
) -> DataFrame:
    """Estimate the floor area covered and the number of active robots in each interval."""
    inputs = InputTables(spark, data_dir)
    return intervals.estimate_area_covered(inputs.samples, inputs.intervals, cell_cm)
