"""Fixed-radius nearest neighbour search and fleet-wide spatial statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hypot,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wakeline.functions.geometry import length, squared_length
from wakeline.operators.steps import compute_tick_steps
from wakeline.operators.tiling import TILE_KEY, Tiling
from wakeline.plans.buckets import SHARD_ROWS, find_skewed_buckets
from wakeline.plans.scratch import spool
from wakeline.sources.tables import SAMPLE_COLUMNS, SAMPLE_KEY

SENSING_RADIUS_CM = 5.0
POSITION_KEY = ["timestamp", "x_coord", "y_coord"]


def find_nearest_neighbours(
    samples: DataFrame, radius: float = SENSING_RADIUS_CM, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """For each sample, count the other robots strictly within ``radius`` and find the nearest.

    Distance is Euclidean, and ties go to the lowest id.
    """
    samples = samples.select(*SAMPLE_COLUMNS)
    tiling = Tiling(radius, reaches_across=4)
    tiles = tiling.place(samples.withColumn("robots", lit(1)))
    if find_skewed_buckets(tiles, TILE_KEY, shard_rows) is None:
        neighbours = _aggregate_neighbours(tiles, tiling, None)
    else:
        neighbours = _aggregate_deduplicated_neighbours(samples, tiling, shard_rows)
    return neighbours.select(
        *SAMPLE_KEY,
        "neighbours",
        col("nearest.id").alias("nearest_id"),
        sqrt("nearest.squared").alias("nearest_distance"),
    )


def compute_fleet_shape(samples: DataFrame) -> DataFrame:
    """Compute the fleet's centroid, spread and heading alignment of moving robots per tick."""
    step_length = hypot("dx", "dy")
    mean_heading = [
        avg(try_divide(component, step_length)) for component in ("dx", "dy")
    ]
    moving_count = count_if(step_length > 0)
    return (
        compute_tick_steps(samples)
        .groupBy("timestamp")
        .agg(
            count("*").alias("robot_count"),
            avg("x_coord").alias("centre_x"),
            avg("y_coord").alias("centre_y"),
            sqrt(var_pop("x_coord") + var_pop("y_coord")).alias("spread"),
            moving_count.alias("movers"),
            when(moving_count > 0, least(length(*mean_heading), lit(1.0))).alias(
                "alignment"
            ),
        )
    )


def _aggregate_neighbours(
    tiles: DataFrame, tiling: Tiling, skewed_tiles: DataFrame | None
) -> DataFrame:
    """Aggregate the neighbours in range. Self-matches are kept so isolated positions get a row."""
    squared_distance = squared_length(
        *[col(f"{axis}_coord") - col(f"other_{axis}") for axis in "xy"]
    )
    is_other = col("robot_a") != col("robot_b")
    neighbour = struct(squared_distance.alias("squared"), col("robot_b").alias("id"))
    return (
        tiling.match(tiles, tiles, skewed_tiles)
        .filter(squared_distance < tiling.reach**2)
        .groupBy(col("robot_a").alias("robot_id"), "timestamp")
        .agg(
            F.sum(when(is_other, col("robots")).otherwise(0)).alias("neighbours"),
            F.min(when(is_other, neighbour)).alias("nearest"),
        )
    )


def _aggregate_deduplicated_neighbours(
    samples: DataFrame, tiling: Tiling, shard_rows: int
) -> DataFrame:
    """Aggregate neighbours after deduplicating shared positions, such as a tracker's default."""
    positions = samples.groupBy(POSITION_KEY).agg(F.min("robot_id"), count("*"))
    positions = spool(positions.toDF(*POSITION_KEY, "first_id", "robots"))
    tiles = tiling.place(positions.withColumnRenamed("first_id", "robot_id"))
    neighbours = _aggregate_neighbours(
        tiles, tiling, find_skewed_buckets(tiles, TILE_KEY, shard_rows)
    )

    join_key = ["first_id", "timestamp"]
    is_first = col("robot_id") == col("first_id")
    joined = samples.join(positions, POSITION_KEY)
    second_ids = (
        joined.filter(~is_first)
        .groupBy(join_key)
        .agg(F.min("robot_id").alias("second_id"))
    )
    colocated_id = when(is_first, col("second_id")).otherwise(col("first_id"))
    colocated = when(
        colocated_id.isNotNull(),
        struct(lit(0.0).alias("squared"), colocated_id.alias("id")),
    )
    return (
        joined.join(neighbours.withColumnRenamed("robot_id", "first_id"), join_key)
        .join(second_ids, join_key, "left")
        .withColumn("neighbours", col("neighbours") + col("robots") - 1)
        .withColumn("nearest", least("nearest", colocated))
    )
