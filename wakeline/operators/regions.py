"""Regions: maximal runs of consecutive close ticks, each with a bounding box."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.plans.runs import RunSpec, with_tick_spans

BOX_AGGREGATES = {
    "region_x_min": F.min,
    "region_x_max": F.max,
    "region_y_min": F.min,
    "region_y_max": F.max,
}
REGION_TIME_RENAMES = {"start_time": "region_start_time", "end_time": "region_end_time"}
REGION_COLUMNS = (*REGION_TIME_RENAMES.values(), *BOX_AGGREGATES)


def to_point_regions(close_samples: DataFrame) -> DataFrame:
    """Convert each close tick to a span whose bounding box is the point (x_coord, y_coord)."""
    bounds = {
        f"region_{axis}_{bound}": col(f"{axis}_coord")
        for axis in "xy"
        for bound in ("min", "max")
    }
    return with_tick_spans(close_samples).withColumns(bounds)


def find_regions(close_samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group close ticks into regions per key. A single tick is a region; any gap ends one."""
    return (
        RunSpec(keys, BOX_AGGREGATES)
        .find(to_point_regions(close_samples))
        .withColumnsRenamed(REGION_TIME_RENAMES)
    )
