"""Floor usage on a square grid. Cells are indexed from the origin, and indices can be negative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_add,
    try_divide,
    when,
)

from wakeline.functions.bitsets import bit_mask, word_index
from wakeline.functions.geometry import grid_cell
from wakeline.functions.speed import SLOW_CM_PER_SEC
from wakeline.operators.steps import build_segments, compute_tick_steps
from wakeline.plans.components import connected_components
from wakeline.plans.joins import with_group_aggregates
from wakeline.plans.scratch import checkpoint

CELL_KEY = ["cell_x", "cell_y"]
CELL_CM = 10.0

# The cell itself and four of its eight neighbours; the other four are covered by symmetry.
NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def build_occupancy_grid(samples: DataFrame, cell_cm: float = CELL_CM) -> DataFrame:
    """Return the sample count and exact distinct robot and tick counts per occupied cell."""
    tick_bitsets = samples.groupBy(
        *grid_cell(cell_cm), "robot_id", word_index("timestamp").alias("word")
    ).agg(bit_or(bit_mask("timestamp")).alias("ticks"), count("*").alias("samples"))
    subtotals = tick_bitsets.groupingSets(
        [[*CELL_KEY, "robot_id"], [*CELL_KEY, "word"]], *CELL_KEY, "robot_id", "word"
    ).agg(bit_or("ticks").alias("ticks"), F.sum("samples").alias("samples"))
    is_word_subtotal = isnotnull("word")
    return subtotals.groupBy(CELL_KEY).agg(
        F.sum(when(is_word_subtotal, col("samples"))).alias("samples"),
        count("robot_id").alias("robot_count"),
        F.sum(when(is_word_subtotal, bit_count("ticks"))).alias("occupied_secs"),
    )


def find_busiest_cells(
    samples: DataFrame, min_share: float = 0.005, cell_cm: float = CELL_CM
) -> DataFrame:
    """Return the cells that contain at least ``min_share`` of all samples.

    There are far fewer cells than samples and counts are partially aggregated before the shuffle,
    so exact counts cost no more than a sketch would. ``estimated_samples`` is therefore exact.
    """
    counts = samples.groupBy(*grid_cell(cell_cm)).agg(
        count("*").alias("estimated_samples")
    )
    return counts.filter(
        try_divide("estimated_samples", lit(samples.count())) >= min_share
    )


def compute_cell_flows(samples: DataFrame, cell_cm: float = CELL_CM) -> DataFrame:
    """Count moves between distinct cells, with each flow's share of its origin's departures."""
    origin_key = ["from_x", "from_y"]
    flows = checkpoint(
        build_segments(samples)
        .select(
            "robot_id",
            *grid_cell(cell_cm, "from", "prev_x", "prev_y"),
            *grid_cell(cell_cm, "to"),
        )
        .filter("from_x != to_x OR from_y != to_y")
        .groupBy(*origin_key, "to_x", "to_y")
        .agg(count("*").alias("moves"), count_distinct("robot_id").alias("robot_count"))
    )
    departures = flows.groupBy(origin_key).agg(F.sum("moves").alias("departures"))
    share = (col("moves") / col("departures")).alias("share")
    return flows.join(departures, origin_key).select(*flows.columns, share)


def find_dwell_sites(
    samples: DataFrame,
    cell_cm: float = 2.0,
    min_samples: int = 60,
    speed_threshold: float = SLOW_CM_PER_SEC,
) -> DataFrame:
    """Return cells with at least ``min_samples`` slow samples, labelled by connected site.

    Cells connect through edges and corners. A site is identified by its first cell by x, then y.
    """
    dense_cells = checkpoint(
        compute_tick_steps(samples)
        .filter(col("step_length") < speed_threshold)
        .groupBy(*grid_cell(cell_cm))
        .agg(count("*").alias("slow_samples"))
        .filter(col("slow_samples") >= min_samples)
        .withColumn("node", monotonically_increasing_id())
    )
    neighbours = [
        struct(
            *[
                try_add(name, lit(delta)).alias(name)
                for name, delta in zip(CELL_KEY, offset)
            ]
        )
        for offset in NEIGHBOUR_OFFSETS
    ]
    edges = dense_cells.select(
        col("node").alias("node_a"), inline(array(*neighbours))
    ).join(dense_cells.withColumnRenamed("node", "node_b"), CELL_KEY)
    labelled_cells = checkpoint(
        dense_cells.join(connected_components(checkpoint(edges)), "node")
    )
    site_aggs = F.min(struct(CELL_KEY)).alias("first"), count("*").alias("site_cells")
    return with_group_aggregates(
        labelled_cells, ["component"], "node", *site_aggs
    ).select(
        *CELL_KEY,
        "slow_samples",
        col("first.cell_x").alias("site_x"),
        col("first.cell_y").alias("site_y"),
        "site_cells",
    )
