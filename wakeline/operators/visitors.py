"""Detection of other robots that entered a watched pair's region during the encounter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    shiftright,
)

from wakeline.operators.watchlist import (
    ORIENTED_COMPARISON_KEY,
    find_oriented_regions,
    resolve_requests,
)
from wakeline.plans.joins import with_join_hint
from wakeline.plans.scratch import checkpoint
from wakeline.sources.tables import SAMPLE_COLUMNS

TIME_BIN_BITS = 4
FINEST_CELL_CM = 16.0
CELLS_ACROSS = 8
GRID_CELL_KEY = ["level", "time_bin", "cell_x", "cell_y"]


def region_visitors(
    samples: DataFrame, robots: DataFrame, watch_pairs: DataFrame
) -> DataFrame:
    """Return the in-region sample count and first timestamp per request, region and visitor."""
    requests = resolve_requests(watch_pairs, robots)
    regions = checkpoint(find_oriented_regions(samples, requests))
    visitor_id = col("robot_id")
    return (
        _join_samples_to_regions(samples, regions)
        .filter((visitor_id != col("lead_id")) & (visitor_id != col("other_id")))
        .groupBy(*ORIENTED_COMPARISON_KEY, "region_start_time", "robot_id")
        .agg(count("*").alias("visit_secs"), F.min("timestamp").alias("first_time"))
        .join(requests, ORIENTED_COMPARISON_KEY)
        .select("pair_id", "region_start_time", "robot_id", "visit_secs", "first_time")
    )


def _join_samples_to_regions(samples: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each sample to every region that contains it in time and space, bounds inclusive.

    The join key is a space-time grid cell. Each region uses the finest grid on which its bounding
    box is at most eight cells wide, so even a box inflated by an outlier covers few cells.
    """
    extent = greatest(
        *[col(f"region_{axis}_max") - col(f"region_{axis}_min") for axis in "xy"]
    )
    level = greatest(
        ceil(log(float(CELLS_ACROSS), extent / FINEST_CELL_CM)) - 1, lit(0)
    )
    levels = regions.agg(collect_set(level)).first()[0]
    region_cells = regions.withColumn("level", level)
    sample_cells = samples.select(
        *SAMPLE_COLUMNS, explode(lit(levels or [0])).alias("level")
    )

    in_region = lit(True)
    for index_col, to_index, value_col, min_col, max_col in (
        ("time_bin", _time_bin, "timestamp", "region_start_time", "region_end_time"),
        ("cell_x", _cell_index, "x_coord", "region_x_min", "region_x_max"),
        ("cell_y", _cell_index, "y_coord", "region_y_min", "region_y_max"),
    ):
        region_cells = region_cells.withColumn(
            index_col, explode(sequence(to_index(min_col), to_index(max_col)))
        )
        sample_cells = sample_cells.withColumn(index_col, to_index(value_col))
        in_region &= col(value_col).between(col(min_col), col(max_col))
    return sample_cells.join(
        with_join_hint(region_cells, region_cells.count()), GRID_CELL_KEY
    ).filter(in_region)


def _time_bin(tick: str) -> Column:
    return shiftright(tick, TIME_BIN_BITS)


def _cell_index(coordinate: str) -> Column:
    return floor(
        col(coordinate) / (FINEST_CELL_CM * F.pow(float(CELLS_ACROSS), "level"))
    )
