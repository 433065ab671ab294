"""Queries that apply statistical and machine learning models to tracks."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.results import deliver, open_output_store
from wakeline.models import (
    anomalies,
    change_points,
    events,
    forecast,
    kalman,
    manoeuvres,
    modes,
    persistence,
)
from wakeline.queries.inputs import InputTables


def filter_track_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each robot's position and velocity from noisy samples with a Kalman filter."""
    return kalman.filter_tracks(InputTables(spark, data_dir).samples)


def step_persistence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly each of a robot's steps depends on the previous step."""
    return persistence.fit_step_persistence(InputTables(spark, data_dir).samples)


def classify_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the event type from each robot's motion in each interval.

    Also writes ``event_accuracy`` for the test intervals, and ``event_suggestions`` with one label
    for each unlabelled interval.
    """
    inputs = InputTables(spark, data_dir)
    result = events.classify_events(inputs.samples, inputs.intervals)
    reports = {
        "event_accuracy": result.accuracy,
        "event_suggestions": result.suggestions,
    }
    deliver(open_output_store(spark, output), reports)
    return result.predictions


def next_position_forecast(
    spark: SparkSession, data_dir: str, horizon_secs: int = 5, output: str | None = None
) -> DataFrame:
    """Return predicted and actual positions ``horizon_secs`` ahead for the holdout set.

    Also writes ``forecast_errors``: the median errors of the model and a no-movement baseline.
    """
    result = forecast.forecast_positions(
        InputTables(spark, data_dir).samples, horizon_secs
    )
    deliver(open_output_store(spark, output), {"forecast_errors": result.errors})
    return result.predictions


def motion_modes(
    spark: SparkSession, data_dir: str, count: int = 4, output: str | None = None
) -> DataFrame:
    """Assign each minute of each robot's track to a motion mode by clustering.

    Also writes ``mode_centres`` with each cluster's centre and size.
    """
    result = modes.cluster_motion_modes(InputTables(spark, data_dir).samples, count)
    deliver(open_output_store(spark, output), {"mode_centres": result.centres})
    return result.minutes


def motion_anomalies(
    spark: SparkSession, data_dir: str, limit: float = 4.0
) -> DataFrame:
    """Return an anomaly score per robot and minute, relative to all minutes across the fleet."""
    return anomalies.detect_motion_anomalies(
        InputTables(spark, data_dir).samples, limit
    )


def behaviour_change_points(
    spark: SparkSession, data_dir: str, min_agreement: float = 0.3
) -> DataFrame:
    """Propose target intervals bounded by change points in the fleet's speed."""
    return change_points.propose_intervals(
        InputTables(spark, data_dir).samples, min_agreement
    )


def recurring_manoeuvres(
    spark: SparkSession, data_dir: str, leg_secs: int = 3, min_robots: int = 3
) -> DataFrame:
    """Find short movement patterns shared by several robots, regardless of position or heading."""
    return manoeuvres.find_recurring_manoeuvres(
        InputTables(spark, data_dir).samples, leg_secs, min_robots
    )
