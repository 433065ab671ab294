"""Queries that ingest a recording's raw files and return results from the tables they write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.ingest import dump, refresh
from wakeline.ingest.incremental import DUPLICATE, load_new_lines
from wakeline.ingest.lines import FILE_ERRORS, REJECTED_LINES
from wakeline.ingest.samples import last_trajectory_id
from wakeline.ingest.tracks import TRACK_PROGRESS, robot_id_from_file_name
from wakeline.jobs.analysis import report_pair
from wakeline.jobs.results import open_output_store, infer_table
from wakeline.operators import extents, speeds
from wakeline.plans.joins import skew_safe_join
from wakeline.plans.scratch import temporary_spools
from wakeline.queries import FIRST_ROBOT, SECOND_ROBOT
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    CORE_TABLES,
    ROBOTS,
    SAMPLE_KEY,
    TARGET_INTERVALS,
    TRAJECTORIES,
    Table,
)


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the three core tables, overwriting any previous load, and summarize the store."""
    return refresh.summarize_store(
        _load_into_store(spark, data_dir, output, *CORE_TABLES)
    )


def load_robots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the robot registry, enforcing unique IDs and unique names."""
    return _load_into_store(spark, data_dir, output, ROBOTS).read(ROBOTS)


def load_trajectories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all track files, deriving robot IDs from file names and ticks from line numbers."""
    return _load_into_store(spark, data_dir, output, TRAJECTORIES).read(TRAJECTORIES)


def load_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the labelled intervals, numbered in file order."""
    return _load_into_store(spark, data_dir, output, TARGET_INTERVALS).read(
        TARGET_INTERVALS
    )


def load_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every line that a load would reject, with its file, line number and reason.

    This is a dry run, so rows go to ``checked_rejects`` and the store's audit tables are unchanged.
    """
    with temporary_spools():
        rejects = refresh.rejected_lines(refresh.validate_recording(spark, data_dir))
        return open_output_store(spark, output).replace(
            infer_table("checked_rejects", rejects), rejects
        )


def load_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each file's validation outcome, including expected files that are missing.

    This is a dry run, so rows go to ``checked_files`` and the store's audit tables are unchanged.
    """
    with temporary_spools():
        outcomes = refresh.load_report(
            spark, refresh.validate_recording(spark, data_dir)
        )
        return open_output_store(spark, output).replace(
            infer_table("checked_files", outcomes), outcomes
        )


def load_file_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a whole recording and return the files that were missing or unreadable."""
    return _load_into_store(spark, data_dir, output, *CORE_TABLES).read(FILE_ERRORS)


def load_tracks_into_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the directory's track files to a copy of its samples, rejecting duplicate keys.

    Returns each valid line as ``added`` or ``duplicate``, with the stored values for its key.
    """
    source = Store(spark, data_dir)
    store = open_output_store(spark, output)
    store.branch_from(source, TRAJECTORIES)
    last_id = last_trajectory_id(store)
    load_new_lines(store, data_dir)

    # A line is valid if it was read and either accepted or rejected only as a duplicate.
    progress = store.read_or_empty(TRACK_PROGRESS)
    line_counts = progress.select(
        robot_id_from_file_name().alias("robot_id"), "line_count"
    )
    invalid_lines = store.read_or_empty(REJECTED_LINES).filter(
        col("reason") != DUPLICATE
    )
    invalid_lines = invalid_lines.select(robot_id_from_file_name(), "line_no").toDF(
        *SAMPLE_KEY
    )
    outcome = when(col("trajectory_id") > last_id, "added").otherwise(DUPLICATE)
    return (
        skew_safe_join(
            store.read(TRAJECTORIES),
            line_counts,
            ["robot_id"],
            "timestamp",
            table_rows=line_counts.count(),
        )
        .filter(col("timestamp").between(1, col("line_count")))
        .join(invalid_lines, list(SAMPLE_KEY), "left_anti")
        .select(
            *SAMPLE_KEY, outcome.alias("outcome"), "trajectory_id", "x_coord", "y_coord"
        )
    )


def restore_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the core tables from a dump that has no constraints and return each row's outcome."""
    return dump.restore_dump(open_output_store(spark, output), Store(spark, data_dir))


def files_to_extents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a recording and return each robot's minimum and maximum x and y."""
    store = _load_into_store(spark, data_dir, output, ROBOTS, TRAJECTORIES)
    return extents.compute_extents(*store.read_all(TRAJECTORIES, ROBOTS))


def files_to_close_regions(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_ROBOT,
    second: str = SECOND_ROBOT,
    threshold: float = CLOSE_THRESHOLD_CM,
    output: str | None = None,
) -> DataFrame:
    """Load a recording and return a pair's close periods. Also writes their total duration."""
    store = _load_into_store(spark, data_dir, output, ROBOTS, TRAJECTORIES)
    regions = report_pair(store, store, first, second, threshold)["close_regions"]
    return regions.orderBy("region_start_time")


def files_to_interval_speeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a recording and return each robot's average speed per interval."""
    store = _load_into_store(spark, data_dir, output, *CORE_TABLES)
    return speeds.interval_speeds(
        *store.read_all(TRAJECTORIES, ROBOTS, TARGET_INTERVALS)
    )


def _load_into_store(
    spark: SparkSession, data_dir: str, output: str | None, *tables: Table
) -> Store:
    store = open_output_store(spark, output)
    refresh.refresh(store, data_dir, tables)
    return store
