"""Streaming queries that consume the data directory's feeds and return results from their sinks.

Each processes all available data. Run it again with the same ``output`` to resume, or pass a
trigger interval as ``every``, such as ``"10 seconds"``, to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.jobs.results import open_output_store
from wakeline.jobs.speed_table import CURRENT_SPEEDS
from wakeline.operators.extents import replace_id_with_name
from wakeline.operators.regions import REGION_TIME_RENAMES
from wakeline.queries import FIRST_ROBOT, SECOND_ROBOT
from wakeline.queries.inputs import InputTables
from wakeline.sources.tables import SAMPLE_COLUMNS, TRAJECTORIES
from wakeline.streaming import alerts, health, periods, robots, samples, speeds
from wakeline.streaming.feeds import read_report_stream, read_track_file_stream
from wakeline.streaming.sink import StoreSink


def stream_track_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each track file exactly once as it arrives."""
    sink = StoreSink(open_output_store(spark, output), every)
    samples.start_track_ingest_stream(
        read_track_file_stream(spark, data_dir), sink
    ).awaitTermination()
    return sink.store.read_or_empty(TRAJECTORIES).select(*SAMPLE_COLUMNS)


def stream_reports_to_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate valid reports by robot and tick, and quarantine invalid ones."""
    sink = StoreSink(open_output_store(spark, output), every)
    samples.start_report_ingest_stream(
        read_report_stream(spark, data_dir), sink
    ).awaitTermination()
    return sink.store.read_or_empty(samples.COUNTED_REPORTS)


def stream_extents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep each registered robot's greatest and least x and y current."""
    sink = StoreSink(open_output_store(spark, output), every)
    registry = InputTables(spark, data_dir).robots
    robots.start_extents_stream(
        read_report_stream(spark, data_dir), sink
    ).awaitTermination()
    return replace_id_with_name(sink.store.read_or_empty(robots.LIVE_EXTENTS), registry)


def stream_latest_position(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each robot's latest position. Late reports never overwrite newer ones."""
    sink = StoreSink(open_output_store(spark, output), every)
    robots.start_latest_positions_stream(
        read_report_stream(spark, data_dir), sink
    ).awaitTermination()
    return sink.store.read_or_empty(robots.LATEST_POSITIONS)


def stream_close_regions(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_ROBOT,
    second: str = SECOND_ROBOT,
    threshold: float = CLOSE_THRESHOLD_CM,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the periods during which two robots are close."""
    sink = StoreSink(open_output_store(spark, output), every)
    registry = InputTables(spark, data_dir).robots
    reports = read_report_stream(spark, data_dir)
    periods.start_close_regions_stream(
        reports, sink, registry, first, second, threshold
    ).awaitTermination()
    return (
        periods.LIVE_REGIONS.read(sink.store)
        .drop("robot_id")
        .withColumnsRenamed(REGION_TIME_RENAMES)
    )


def stream_proximity_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CLOSE_THRESHOLD_CM,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert for each tick at which any two reporting robots are close."""
    sink = StoreSink(open_output_store(spark, output), every)
    alerts.start_proximity_alerts_stream(
        read_report_stream(spark, data_dir), sink, threshold
    ).awaitTermination()
    return sink.store.read_or_empty(alerts.PROXIMITY_ALERTS)


def stream_interval_speeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each robot's average speed and slow flag per target interval."""
    sink = StoreSink(open_output_store(spark, output), every)
    inputs = InputTables(spark, data_dir)
    reports = read_report_stream(spark, data_dir)
    speeds.start_interval_speeds_stream(
        reports, sink, inputs.robots, inputs.intervals
    ).awaitTermination()
    return (
        sink.store.read_or_empty(CURRENT_SPEEDS).filter("samples >= 2").drop("robot_id")
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the feed's volume, invalid reports and latency per minute."""
    sink = StoreSink(open_output_store(spark, output), every)
    health.start_feed_health_stream(
        read_report_stream(spark, data_dir), sink
    ).awaitTermination()
    return sink.store.read_or_empty(health.FEED_HEALTH)


def stream_radio_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each robot's reports into periods of continuous radio contact."""
    sink = StoreSink(open_output_store(spark, output), every)
    periods.start_radio_sessions_stream(
        read_report_stream(spark, data_dir), sink
    ).awaitTermination()
    return periods.RADIO_SESSIONS.read(sink.store)


def stream_stall_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag robots that keep reporting but stay within 1 cm for 30 seconds."""
    sink = StoreSink(open_output_store(spark, output), every)
    alerts.start_stall_alerts_stream(
        read_report_stream(spark, data_dir), sink
    ).awaitTermination()
    return sink.store.read_or_empty(alerts.STALL_ALERTS)
