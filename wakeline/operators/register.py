"""Lookups and joins between samples and the robot registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from wakeline.sources.tables import SAMPLE_COLUMNS


def lookup_robot_ids(robots: DataFrame, *names: str) -> list[int | None]:
    """Return the robot id for each name, or None where there is no exact match.

    Names are unique, so this collects at most one row per name. Filtering on literal ids lets
    Parquet predicate pushdown skip other robots' samples, which a join would have to read.
    """
    ids_by_name = dict(
        robots.filter(col("name").isin(*names)).select("name", "robot_id").collect()
    )
    return [ids_by_name.get(name) for name in names]


def select_robot_names(robots: DataFrame) -> DataFrame:
    """Select ``robot_id`` and ``robot_name`` for joining to per-robot results."""
    return robots.select("robot_id", col("name").alias("robot_name"))


def time_slice(
    samples: DataFrame, robots: DataFrame, robot: str | int, start: int, end: int
) -> DataFrame:
    """Return the samples of one robot, given by name or id, from ``start`` to ``end`` inclusive."""
    robot_id = lookup_robot_ids(robots, robot)[0] if isinstance(robot, str) else robot
    in_slice = (col("robot_id") == robot_id) & col("timestamp").between(start, end)
    return samples.filter(in_slice).select(*SAMPLE_COLUMNS).orderBy("timestamp")


def compute_track_coverage(samples: DataFrame) -> DataFrame:
    """Compute each robot's sample count, first and last timestamps, and last known position."""
    return samples.groupBy("robot_id").agg(
        count("*").alias("samples"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        max_by("x_coord", "timestamp").alias("last_x"),
        max_by("y_coord", "timestamp").alias("last_y"),
    )


def find_orphan_tracks(samples: DataFrame, robots: DataFrame) -> DataFrame:
    """Return track coverage for unregistered robots, whose samples are not rejected on load."""
    return (
        compute_track_coverage(samples)
        .drop("last_x", "last_y")
        .join(robots, "robot_id", "left_anti")
    )
