"""Queries over individual robot tracks."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.speed import SLOW_CM_PER_SEC, MAX_SPEED_CM_PER_SEC
from wakeline.jobs.adhoc import run_sql
from wakeline.jobs.analysis import report_extents
from wakeline.jobs.results import deliver, open_output_store
from wakeline.operators import (
    constraints,
    extents,
    hulls,
    motion,
    register,
    simplify,
    tracks,
)
from wakeline.queries import FIRST_ROBOT
from wakeline.queries.inputs import InputTables

# Path totals for one robot over a tick range. Each window partition holds one 4096-tick block plus
# the previous block's last sample, which avoids sorting a long track in a single task.
PATH_TOTALS_SQL = """
WITH points AS (
    SELECT robot_id, shiftright(timestamp, 12) AS block, timestamp, x_coord, y_coord
    FROM trajectories
    WHERE robot_id = (SELECT robot_id FROM robots WHERE name = ?) AND timestamp BETWEEN ? AND ?
),
bridges AS (
    SELECT robot_id, lead(block) OVER (PARTITION BY robot_id ORDER BY block) AS next_block,
           max(timestamp), max_by(x_coord, timestamp), max_by(y_coord, timestamp)
    FROM points
    GROUP BY robot_id, block
),
steps AS (
    SELECT timestamp - lag(timestamp) OVER in_block AS secs,
           x_coord - lag(x_coord) OVER in_block AS dx,
           y_coord - lag(y_coord) OVER in_block AS dy
    FROM (SELECT * FROM points UNION ALL SELECT * FROM bridges WHERE next_block IS NOT NULL)
    WINDOW in_block AS (PARTITION BY robot_id, block ORDER BY timestamp)
)
SELECT sum(sqrt(dx * dx + dy * dy)) AS total_distance, sum(secs) AS total_duration_segments
FROM steps
"""


def x_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest and least x of each registered robot, sorted by name."""
    inputs = InputTables(spark, data_dir)
    return extents.select_axis(
        extents.compute_extents(inputs.samples, inputs.robots), "x"
    )


def y_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest and least y of each registered robot, sorted by name."""
    inputs = InputTables(spark, data_dir)
    return extents.select_axis(
        extents.compute_extents(inputs.samples, inputs.robots), "y"
    )


def extent_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The greatest and least x and y of each registered robot, also stored as a report per axis."""
    return report_extents(
        InputTables(spark, data_dir).store, open_output_store(spark, output)
    )


def approx_core_extents(
    spark: SparkSession, data_dir: str, tail: float = 0.01
) -> DataFrame:
    """Estimate each robot's x and y extents, trimming the tails to exclude outliers."""
    inputs = InputTables(spark, data_dir)
    return extents.compute_trimmed_extents(inputs.samples, inputs.robots, tail)


def track_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and perimeter of each track's convex hull, along with its bounding box."""
    return hulls.track_hulls(InputTables(spark, data_dir).samples)


def orphan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with no matching row in the robots table."""
    inputs = InputTables(spark, data_dir)
    return register.find_orphan_tracks(inputs.samples, inputs.robots)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core table rows that violate each not-null, unique or foreign key constraint."""
    inputs = InputTables(spark, data_dir)
    return constraints.audit_constraints(
        inputs.samples, inputs.robots, inputs.intervals
    )


def time_slice(
    spark: SparkSession,
    data_dir: str,
    name: str = FIRST_ROBOT,
    start: int = 200,
    end: int = 4200,
    robot_id: int | None = None,
) -> DataFrame:
    """Return the samples of one robot, selected by name or ID, within an inclusive tick range."""
    inputs = InputTables(spark, data_dir)
    robot = name if robot_id is None else robot_id
    return register.time_slice(inputs.samples, inputs.robots, robot, start, end)


def sql_with_parameters(
    spark: SparkSession,
    data_dir: str,
    name: str = FIRST_ROBOT,
    start: int = 100,
    end: int = 50_000_000,
) -> DataFrame:
    """Compute one robot's path length and duration, as an example of parameterised ad hoc SQL."""
    return run_sql(
        InputTables(spark, data_dir).store, PATH_TOTALS_SQL, [name, start, end]
    )


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment between consecutive samples, with its length and speed."""
    return tracks.build_track_segments(InputTables(spark, data_dir).samples)


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered robot's coverage, distance travelled and overall speed."""
    inputs = InputTables(spark, data_dir)
    return tracks.summarise_tracks(inputs.samples, inputs.robots)


def track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each robot's track and the displacement across each gap."""
    return tracks.find_track_gaps(InputTables(spark, data_dir).samples)


def fill_short_gaps(
    spark: SparkSession, data_dir: str, max_missing: int = 10
) -> DataFrame:
    """Return all samples, with short gaps filled by linear interpolation."""
    return tracks.fill_short_gaps(InputTables(spark, data_dir).samples, max_missing)


def position_spikes(
    spark: SparkSession, data_dir: str, top_speed: float = MAX_SPEED_CM_PER_SEC
) -> DataFrame:
    """Detect single-sample outliers whose incoming and outgoing speeds exceed the maximum."""
    return tracks.detect_position_spikes(
        InputTables(spark, data_dir).samples, top_speed
    )


def minute_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a per-minute rollup of every track, for plots and long-range analysis."""
    rollup_df = tracks.roll_up_by_minute(InputTables(spark, data_dir).samples)
    return deliver(open_output_store(spark, output), {"minute_rollup": rollup_df})[
        "minute_rollup"
    ]


def simplify_tracks(
    spark: SparkSession, data_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Downsample tracks so that every position can be reconstructed within the tolerance."""
    return simplify.simplify_tracks(InputTables(spark, data_dir).samples, tolerance)


def rolling_speed(
    spark: SparkSession,
    data_dir: str,
    secs: int = 30,
    slow_below: float = SLOW_CM_PER_SEC,
) -> DataFrame:
    """Compute the average speed over a trailing window for each sample, and flag slow values."""
    return motion.compute_rolling_speed(
        InputTables(spark, data_dir).samples, secs, slow_below
    )


def slow_spells(
    spark: SparkSession,
    data_dir: str,
    min_secs: int = 10,
    slow_below: float = SLOW_CM_PER_SEC,
) -> DataFrame:
    """Find sustained periods in which a robot was stationary or moving slowly."""
    return motion.find_slow_periods(
        InputTables(spark, data_dir).samples, min_secs, slow_below
    )


def turns_and_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how smoothly each robot drives, based on its acceleration and sharp turns."""
    return motion.compute_turns_and_acceleration(InputTables(spark, data_dir).samples)


def mean_squared_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean squared displacement by robot and lag, to tell directed from random motion."""
    return motion.compute_mean_squared_displacement(
        InputTables(spark, data_dir).samples
    )
