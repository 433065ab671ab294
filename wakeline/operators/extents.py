"""Spatial extents per robot. Samples are aggregated per robot before names are joined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from wakeline.operators.register import select_robot_names

QUANTILE_ACCURACY = 2000


def bounding_box() -> list[Column]:
    """Return the aggregate expressions ``x_min``, ``x_max``, ``y_min`` and ``y_max``."""
    return [
        agg_func(f"{axis}_coord").alias(f"{axis}_{suffix}")
        for axis in "xy"
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    ]


def compute_extents_by_id(samples: DataFrame) -> DataFrame:
    """Return the maximum and minimum coordinates per ``robot_id``. Supports streaming input."""
    return samples.groupBy("robot_id").agg(
        F.max("x_coord").alias("max_x_reached"),
        F.min("x_coord").alias("min_x_reached"),
        F.max("y_coord").alias("max_y_reached"),
        F.min("y_coord").alias("min_y_reached"),
    )


def replace_id_with_name(df: DataFrame, robots: DataFrame) -> DataFrame:
    """Replace ``robot_id`` with ``robot_name``, dropping unregistered robots."""
    return select_robot_names(robots).join(df, "robot_id").drop("robot_id")


def compute_extents(samples: DataFrame, robots: DataFrame) -> DataFrame:
    """The greatest and least coordinates of each registered robot with samples, sorted by name."""
    return replace_id_with_name(compute_extents_by_id(samples), robots).orderBy(
        "robot_name"
    )


def select_axis(extents: DataFrame, axis: str) -> DataFrame:
    """Select the ``x`` or ``y`` extents, letting Spark prune the other coordinate from the scan."""
    return extents.select("robot_name", f"max_{axis}_reached", f"min_{axis}_reached")


def compute_trimmed_extents(
    samples: DataFrame, robots: DataFrame, tail: float = 0.01
) -> DataFrame:
    """Each registered robot's range without the outermost ``tail`` of its samples on each side.

    The bounds come from mergeable sketches and are off by at most 0.05% of the samples in rank.
    """
    quantiles = samples.groupBy("robot_id").agg(
        count("*").alias("samples"),
        *[
            percentile_approx(
                f"{axis}_coord", [tail, 1 - tail], QUANTILE_ACCURACY
            ).alias(axis)
            for axis in "xy"
        ],
    )
    bounds = [
        col(axis)[index].alias(f"{axis}_{suffix}")
        for axis in "xy"
        for index, suffix in enumerate(("low", "high"))
    ]
    return replace_id_with_name(
        quantiles.select("robot_id", "samples", *bounds), robots
    )
