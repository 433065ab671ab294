"""Hierarchical grid join for overlapping bounding boxes of different robots, at any box size.

Each box is assigned to the finest grid whose cells are at least as wide as the box, so it covers at
most four cells. Two boxes are matched on the coarser of their grids, and only in the cell containing
the minimum corner of their intersection. A huge box caused by an outlier therefore needs no more
replication than any other.

Boxes on the same grid level are matched in a self-join whose sides share a shuffle. A box is
shuffled again only to probe a coarser cell that may contain a larger box.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    equal_null,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    struct,
    when,
)

from wakeline.plans.buckets import SHARD_ROWS, find_skewed_buckets, join_on_buckets
from wakeline.plans.joins import bloom_prefilter
from wakeline.plans.scratch import spool

LEVEL_FACTOR = 2
# Coordinates are clamped to this limit for indexing, keeping cell indices finite without losing overlaps.
FLOOR_LIMIT_CM = 1e15
CELL_KEY = ["level", "slot", "cell_x", "cell_y"]

# Returns the inclusive lower and upper bounds of a row's box along axis "t", "x" or "y".
Extent = Callable[[Column, str], tuple[Column, Column]]


def stored_extent(box: Column, axis: str) -> tuple[Column, Column]:
    """Return the bounds stored in a box's ``<axis>_min`` and ``<axis>_max`` columns."""
    return box[f"{axis}_min"], box[f"{axis}_max"]


def find_overlapping_boxes(
    boxes: DataFrame,
    cell_cm: float,
    slot_bits: int,
    shard_rows: int = SHARD_ROWS,
    extent: Extent = stored_extent,
) -> DataFrame:
    """Return box pairs overlapping in space and time, as structs ``a`` and ``b`` in ``robot_id`` order.

    Bounds that ``extent`` derives from other columns are neither materialised nor shuffled.
    The finest cells should be a few times as wide as a typical box. Cells span ``2**slot_bits`` ticks.
    """
    bounds = {axis: extent(struct(*boxes.columns), axis) for axis in "txy"}
    size = greatest(
        *[_filed(bounds[axis][1]) - _filed(bounds[axis][0]) for axis in "xy"]
    )
    native_level = ceil(log(float(LEVEL_FACTOR), greatest(size / cell_cm, lit(1.0))))
    boxes_with_level = spool(boxes.withColumn("own_level", native_level))

    def to_cell_index(axis: str, value: Column) -> Column:
        if axis == "t":
            return shiftright(value, slot_bits)
        return floor(_filed(value) / col("cell_cm"))

    def explode_to_cells(df: DataFrame) -> DataFrame:
        """Emit a row per covered cell, with a ``continued`` bit per axis on which it is not first."""
        width = cell_cm * F.pow(lit(LEVEL_FACTOR), "level")
        df = df.withColumns({"cell_cm": width, "continued": lit(0)})
        for axis, name in zip("txy", CELL_KEY[1:]):
            first, last = (to_cell_index(axis, bound) for bound in bounds[axis])
            continued = 2 * col("continued") + (~equal_null(name, first)).cast("int")
            df = df.withColumn(name, explode(sequence(first, last)))
            df = df.withColumn("continued", continued)
        return df.select(*boxes.columns, "continued", *CELL_KEY)

    native_boxes = boxes_with_level.withColumnRenamed("own_level", "level")
    native_cells = explode_to_cells(native_boxes)
    if (
        skewed_buckets := find_skewed_buckets(native_cells, CELL_KEY, shard_rows)
    ) is None:
        join_inputs = [(native_cells, None)]
    else:
        # Salted join sides cannot share a shuffle, so join the unskewed cells separately.
        unskewed_rows, skewed_rows = (
            native_cells.join(skewed_buckets, CELL_KEY, how) for how in ("anti", "semi")
        )
        join_inputs = [(unskewed_rows, None), (skewed_rows, skewed_buckets)]

    a, b = (struct(*[f"{side}.{name}" for name in boxes.columns]) for side in "ab")
    # On each axis, the intersection's minimum corner is in the first cell of one of the two boxes.
    overlaps = col("a.continued").bitwiseAND(col("b.continued")) == 0
    for axis in "xyt":
        (a_min, a_max), (b_min, b_max) = extent(a, axis), extent(b, axis)
        overlaps &= greatest(a_min, b_min) <= least(a_max, b_max)
    is_ordered = a.robot_id < b.robot_id
    pairs = [
        join_on_buckets(df, df, CELL_KEY, shard_counts)
        .filter(is_ordered & overlaps)
        .select(_pair_struct(a, b))
        for df, shard_counts in join_inputs
    ]

    large_boxes = native_boxes.filter(col("level") > 0)
    if levels := [
        row.level for row in large_boxes.select("level").distinct().collect()
    ]:
        coarse_cells = explode_to_cells(large_boxes)
        replicated = boxes_with_level.withColumn(
            "level", explode(lit(levels).cast("array<long>"))
        )
        probe_cells = bloom_prefilter(
            explode_to_cells(replicated.filter("level > own_level")),
            coarse_cells,
            CELL_KEY,
        )
        skewed_buckets = find_skewed_buckets(
            coarse_cells.union(probe_cells), CELL_KEY, shard_rows
        )
        candidates = join_on_buckets(
            coarse_cells, probe_cells, CELL_KEY, skewed_buckets
        )
        pair = when(is_ordered, _pair_struct(a, b)).otherwise(_pair_struct(b, a))
        pairs.append(
            candidates.filter((a.robot_id != b.robot_id) & overlaps).select(pair)
        )

    # F.inline prevents pushdown of a caller's filters into the join condition, which would grow too long.
    return reduce(DataFrame.union, pairs).toDF("pair").select(inline(array("pair")))


def _pair_struct(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))


def _filed(coordinate: Column) -> Column:
    return greatest(least(coordinate, lit(FLOOR_LIMIT_CM)), lit(-FLOOR_LIMIT_CM))
