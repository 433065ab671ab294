"""Proximity optimisations for dense crowds, where enumerating close pairs takes quadratic time.

The floor is divided into grid cells small enough that all positions in a cell are close to each
other. Contact between two cells then depends only on their boundary points: the Pareto front of
each cell's positions in the direction of the other cell.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_add,
    xxhash64,
)

from wakeline.functions.geometry import grid_cell, is_close
from wakeline.operators.tiling import SECOND_ROBOT_RENAMES, PAIR_COLUMNS
from wakeline.plans.scratch import spool
from wakeline.sources.tables import SAMPLE_COLUMNS

# Cell side length as a fraction of the threshold. Positions three cells apart are never close.
CELL_SIZE_FACTOR = 0.75
CELL_KEY = ["timestamp", "cell_x", "cell_y"]
DIRECTION_COLUMNS = ["toward_x", "toward_y"]
BOUNDARY_SHARDS = 1024


def build_crowd_links(samples: DataFrame, threshold: float) -> DataFrame:
    """Return about one close pair per sample, preserving the connectivity of all close pairs."""
    binned_samples = spool(_with_cell(samples, threshold))
    return _link_within_cells(binned_samples, threshold).unionByName(
        _link_between_cells(binned_samples, threshold)
    )


def find_outermost_positions(positions: DataFrame, threshold: float) -> DataFrame:
    """Reduce the positions per robot and tick to the boundary points that determine contacts."""
    return (
        _find_boundary_points(_with_cell(positions, threshold), "robot_id")
        .select(*SAMPLE_COLUMNS)
        .distinct()
    )


def _with_cell(samples: DataFrame, threshold: float) -> DataFrame:
    return samples.select(*SAMPLE_COLUMNS, *grid_cell(threshold * CELL_SIZE_FACTOR))


def _link_within_cells(binned_samples: DataFrame, threshold: float) -> DataFrame:
    """Link every robot to the robot with the lowest id in its cell."""
    lowest_id_aggs = [
        min_by(name, "robot_id").alias(alias)
        for name, alias in SECOND_ROBOT_RENAMES.items()
    ]
    return (
        binned_samples.withColumnRenamed("robot_id", "robot_a")
        .join(binned_samples.groupBy(CELL_KEY).agg(*lowest_id_aggs), CELL_KEY)
        .filter((col("robot_a") != col("robot_b")) & is_close(threshold))
        .select(PAIR_COLUMNS)
    )


def _link_between_cells(binned_samples: DataFrame, threshold: float) -> DataFrame:
    """Return one link per pair of cells whose facing boundaries contain a close pair."""
    boundary_points = _find_boundary_points(binned_samples)
    is_forward = "toward_x > 0 OR (toward_x = 0 AND toward_y > 0)"
    sources = boundary_points.filter(is_forward).withColumnRenamed(
        "robot_id", "robot_a"
    )
    targets = boundary_points.withColumnsRenamed(
        {**SECOND_ROBOT_RENAMES, "cell_x": "far_x", "cell_y": "far_y"}
    )
    for axis in "xy":
        cell = col(f"cell_{axis}")
        direction = col(f"toward_{axis}")
        neighbour_cell = explode(
            sequence(try_add(cell, direction), try_add(cell, 2 * direction))
        )
        sources = sources.withColumn(f"far_{axis}", neighbour_cell)
        targets = targets.withColumn(f"toward_{axis}", -direction)
    return (
        sources.join(targets, ["timestamp", "far_x", "far_y", *DIRECTION_COLUMNS])
        .filter(is_close(threshold))
        .groupBy(*CELL_KEY, "far_x", "far_y")
        .agg(F.min(struct(PAIR_COLUMNS)).alias("link"))
        .select("link.*")
    )


def _find_boundary_points(binned_samples: DataFrame, *keys: str) -> DataFrame:
    """Return the Pareto front per cell and ``keys`` in each of the eight compass directions.

    Fronts are computed within shards of a cell first, so no task sorts an entire dense cell.
    """
    candidates = binned_samples
    for direction_column in DIRECTION_COLUMNS:
        candidates = candidates.withColumn(direction_column, explode(lit([-1, 0, 1])))
    candidates = candidates.filter("toward_x != 0 OR toward_y != 0")
    signed_x, signed_y = (col(f"toward_{axis}") * col(f"{axis}_coord") for axis in "xy")
    for num_shards in (BOUNDARY_SHARDS, 1):
        shard = pmod(xxhash64(*SAMPLE_COLUMNS), lit(num_shards))
        preceding_window = (
            Window.partitionBy(*CELL_KEY, *DIRECTION_COLUMNS, *keys, shard)
            .orderBy(signed_x.desc(), signed_y.desc(), "robot_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_non_dominated = coalesce(
            signed_y > F.max(signed_y).over(preceding_window), lit(True)
        )
        candidates = (
            candidates.withColumn("unbeaten", is_non_dominated)
            .filter("unbeaten")
            .drop("unbeaten")
        )
    return spool(candidates)
