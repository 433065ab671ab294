"""Queries for a single named robot pair and for all pairs on the watchlist."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.functions.speed import SLOW_CM_PER_SEC
from wakeline.jobs.analysis import run_analysis
from wakeline.jobs.results import open_output_store
from wakeline.operators import pair, visitors, warping, watchlist
from wakeline.queries import FIRST_ROBOT, SECOND_ROBOT
from wakeline.queries.inputs import InputTables


def close_samples(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_ROBOT,
    second: str = SECOND_ROBOT,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> DataFrame:
    """Return every tick at which two robots were close, with both positions."""
    inputs = InputTables(spark, data_dir)
    return pair.find_close_samples(
        inputs.samples, inputs.robots, first, second, threshold
    )


def close_regions(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_ROBOT,
    second: str = SECOND_ROBOT,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> DataFrame:
    """Return a pair's contiguous close periods, each with the first robot's bounding box."""
    return pair.close_regions(close_samples(spark, data_dir, first, second, threshold))


def close_duration(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_ROBOT,
    second: str = SECOND_ROBOT,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> DataFrame:
    """Return the number of seconds during which two robots were close."""
    return pair.close_duration(close_samples(spark, data_dir, first, second, threshold))


def close_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_ROBOT,
    second: str = SECOND_ROBOT,
) -> DataFrame:
    """Compute a pair's close duration and encounter count for a range of thresholds."""
    inputs = InputTables(spark, data_dir)
    return pair.sweep_thresholds(inputs.samples, inputs.robots, first, second)


def analysis_run(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_ROBOT,
    second: str = SECOND_ROBOT,
    threshold: float = CLOSE_THRESHOLD_CM,
    slow_below: float = SLOW_CM_PER_SEC,
    output: str | None = None,
) -> DataFrame:
    """Write close regions, close duration and interval speeds in one run, and return a summary."""
    input_store = InputTables(spark, data_dir).store
    output_store = open_output_store(spark, output)
    return run_analysis(input_store, output_store, first, second, threshold, slow_below)


def watched_pair_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched pair's close periods and bounding boxes, using its own threshold."""
    inputs = InputTables(spark, data_dir)
    return watchlist.find_watched_regions(
        inputs.samples, inputs.robots, inputs.watch_pairs
    )


def watched_pair_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seconds each watched pair was observed together and the seconds it was close."""
    inputs = InputTables(spark, data_dir)
    return watchlist.compute_watched_durations(
        inputs.samples, inputs.robots, inputs.watch_pairs
    )


def closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time and location of each watched pair's closest approach."""
    inputs = InputTables(spark, data_dir)
    return watchlist.find_closest_approach(
        inputs.samples, inputs.robots, inputs.watch_pairs
    )


def follower_lag(spark: SparkSession, data_dir: str, max_lag: int = 10) -> DataFrame:
    """Estimate which robot in each watched pair follows the other, and the lag in seconds."""
    inputs = InputTables(spark, data_dir)
    return watchlist.follower_lag(
        inputs.samples, inputs.robots, inputs.watch_pairs, max_lag
    )


def region_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other robots that entered a watched pair's encounter region during the encounter."""
    inputs = InputTables(spark, data_dir)
    return visitors.region_visitors(inputs.samples, inputs.robots, inputs.watch_pairs)


def pair_path_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watched pair's path similarity per minute, allowing for time warping."""
    inputs = InputTables(spark, data_dir)
    return warping.compute_path_similarity(
        inputs.samples, inputs.robots, inputs.watch_pairs
    )
