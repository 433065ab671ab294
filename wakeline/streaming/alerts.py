"""Streaming alerts for proximity (robots close together) and stalls (reporting but not moving)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, bit_or, col, explode, greatest
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.bitsets import bit_mask
from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.functions.ticks import period_start
from wakeline.ingest.reports import filter_valid_reports
from wakeline.operators.extents import bounding_box
from wakeline.operators.proximity import find_close_robots
from wakeline.plans.blocks import Reader, rows_in_blocks, get_distinct_blocks
from wakeline.plans.scratch import checkpoint
from wakeline.sources.tables import (
    TIMESTAMP_ORDER,
    SAMPLE_COLUMNS,
    SAMPLE_SCHEMA,
    Table,
)
from wakeline.streaming.sink import StoreSink

REPORTED_POSITIONS = Table("reported_positions", SAMPLE_SCHEMA, order=TIMESTAMP_ORDER)
PROXIMITY_ALERTS = Table(
    "proximity_alerts",
    "timestamp bigint, robot_a bigint, robot_b bigint",
    order=TIMESTAMP_ORDER,
)

WINDOW_KEY = ("robot_id", "window_start")
STALL_WINDOWS = Table(
    "stall_windows",
    "robot_id bigint, window_start bigint, ticks bigint,"
    " x_min double, x_max double, y_min double, y_max double",
    WINDOW_KEY,
    order=("window_start",),
)
STALL_ALERTS = Table(
    "stall_alerts",
    "robot_id bigint, window_start bigint, reported_secs bigint, x_range double, y_range double",
    WINDOW_KEY,
    order=("window_start",),
)

# Slide interval of the stall windows. Each lasts twice this long, so its ticks fit a 64-bit mask.
STALL_SLIDE_SECS = 15


def start_proximity_alerts_stream(
    reports_df: DataFrame, sink: StoreSink, threshold: float = CLOSE_THRESHOLD_CM
) -> StreamingQuery:
    """Append one row to ``proximity_alerts`` per tick and robot pair with close reported positions.

    All valid reports are used, including multiple reports for one tick. Alerts are deduplicated.
    """
    store = sink.store

    def process_batch(batch_df: DataFrame) -> None:
        new_positions_df = store.append(REPORTED_POSITIONS, batch_df.distinct())
        affected_ticks = get_distinct_blocks(new_positions_df, "timestamp")
        stored_positions_df = rows_in_blocks(
            store.reader(REPORTED_POSITIONS), affected_ticks
        )
        alerts_df = find_close_robots(new_positions_df, stored_positions_df, threshold)
        if store.has(PROXIMITY_ALERTS):
            existing_alerts_df = rows_in_blocks(
                store.reader(PROXIMITY_ALERTS), affected_ticks
            )
            alerts_df = alerts_df.join(
                existing_alerts_df, PROXIMITY_ALERTS.columns, "left_anti"
            )
        store.append(PROXIMITY_ALERTS, alerts_df)

    positions_df = filter_valid_reports(reports_df).select(*SAMPLE_COLUMNS)
    return sink.start("proximity", positions_df, process_batch, [float(threshold)])


def start_stall_alerts_stream(
    reports_df: DataFrame,
    sink: StoreSink,
    tolerance_cm: float = 1.0,
    min_secs: int = 15,
) -> StreamingQuery:
    """Maintain ``stall_alerts``: 30-second windows in which a reporting robot was stationary.

    An alert is retracted if later reports show movement.
    """
    store = sink.store

    def process_batch(batch_df: DataFrame) -> None:
        windows_df = _aggregate_windows(batch_df)
        has_history = store.has(STALL_WINDOWS)
        if has_history:
            windows_df = _merge_windows(
                store.reader(STALL_WINDOWS), checkpoint(windows_df)
            )
        windows_df = store.upsert(STALL_WINDOWS, windows_df)
        metrics_df = windows_df.select(
            *WINDOW_KEY,
            bit_count("ticks").alias("reported_secs"),
            *[
                (col(f"{axis}_max") - col(f"{axis}_min")).alias(f"{axis}_range")
                for axis in "xy"
            ],
        )
        is_stationary = greatest("x_range", "y_range") < tolerance_cm
        stalled_df = metrics_df.filter(
            is_stationary & (col("reported_secs") >= min_secs)
        )
        existing_alerts_df = (
            _get_matching_windows(store.reader(STALL_ALERTS), windows_df)
            if has_history
            else None
        )
        store.upsert(STALL_ALERTS, stalled_df, clear=existing_alerts_df)

    return sink.start(
        "stalls",
        filter_valid_reports(reports_df),
        process_batch,
        [float(tolerance_cm), min_secs],
    )


def _aggregate_windows(reports_df: DataFrame) -> DataFrame:
    """Compute each window's tick bitmask and bounding box. Duplicate reports affect neither."""
    latest_start = period_start("timestamp", STALL_SLIDE_SECS)
    return (
        reports_df.withColumn(
            "window_start",
            explode(array(latest_start - STALL_SLIDE_SECS, latest_start)),
        )
        .groupBy(*WINDOW_KEY)
        .agg(bit_or(bit_mask("timestamp")).alias("ticks"), *bounding_box())
    )


def _get_matching_windows(reader: Reader, windows_df: DataFrame) -> DataFrame:
    affected_blocks = get_distinct_blocks(windows_df, *WINDOW_KEY, tick="window_start")
    return rows_in_blocks(reader, affected_blocks, tick="window_start")


def _merge_windows(reader: Reader, windows_df: DataFrame) -> DataFrame:
    return (
        _get_matching_windows(reader, windows_df)
        .unionByName(windows_df)
        .groupBy(*WINDOW_KEY)
        .agg(
            bit_or("ticks").alias("ticks"),
            *[F.min(name).alias(name) for name in ("x_min", "y_min")],
            *[F.max(name).alias(name) for name in ("x_max", "y_max")],
        )
    )
