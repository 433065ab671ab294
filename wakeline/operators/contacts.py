"""Fleet-wide contact analysis: robot pairs, contact times, locations and speeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from wakeline.functions.bitsets import bit_mask, word_index
from wakeline.functions.geometry import CLOSE_THRESHOLD_CM, grid_cell
from wakeline.operators.intervals import build_interval_index
from wakeline.operators.proximity import (
    ROBOT_PAIR_KEY,
    find_close_pairs,
    build_contact_links,
)
from wakeline.operators.regions import find_regions
from wakeline.operators.register import select_robot_names
from wakeline.operators.steps import build_segments
from wakeline.plans.blocks import block_window, drop_padding, with_margin
from wakeline.plans.components import symmetrise_edges
from wakeline.plans.joins import skew_safe_join, estimate_narrow_row_count
from wakeline.plans.scratch import checkpoint


def find_contact_regions(
    samples: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return every pairwise encounter, with the bounding box of the robot with the lower id."""
    return find_regions(find_close_pairs(samples, threshold), ROBOT_PAIR_KEY)


def compute_contact_totals(
    samples: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return total contact seconds and first and last contact times for each pair that met."""
    return (
        find_close_pairs(samples, threshold)
        .groupBy(ROBOT_PAIR_KEY)
        .agg(
            F.count("*").alias("close_secs"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def build_contact_table(
    samples: DataFrame, robots: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """The contact totals among registered robots, with their names."""
    totals = _with_robot_names(compute_contact_totals(samples, threshold), robots)
    return totals.select(
        *ROBOT_PAIR_KEY, "name_a", "name_b", "close_secs", "first_time", "last_time"
    )


def compute_contact_exposure(
    samples: DataFrame, robots: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """For every registered robot: how long it was close to others, to how many, and to whom most.

    Close ticks are packed 64 to a word straight after the proximity join, so later steps move few
    rows, and time with several partners at once is counted by merging bits.
    """
    tick_bitsets = (
        find_close_pairs(samples, threshold)
        .groupBy(*ROBOT_PAIR_KEY, word_index("timestamp").alias("word"))
        .agg(bit_or(bit_mask("timestamp")).alias("ticks"))
    )
    tick_bitsets = _with_robot_names(tick_bitsets, robots).select(*tick_bitsets.columns)
    tick_bitsets = symmetrise_edges(
        checkpoint(tick_bitsets), ROBOT_PAIR_KEY
    ).withColumnRenamed("robot_a", "robot_id")

    partner_stats = (
        tick_bitsets.groupBy("robot_id", "robot_b")
        .agg(F.sum(bit_count("ticks")).alias("secs"))
        .groupBy("robot_id")
        .agg(
            F.count("*").alias("partners"),
            F.sum("secs").alias("pair_secs"),
            min_by("robot_b", struct(-col("secs"), "robot_b")).alias("top_partner"),
            F.max("secs").alias("top_partner_secs"),
        )
    )
    contact_durations = (
        tick_bitsets.groupBy("robot_id", "word")
        .agg(bit_count(bit_or("ticks")).alias("secs"))
        .groupBy("robot_id")
        .agg(F.sum("secs").alias("contact_secs"))
    )
    count_columns = ["partners", "contact_secs", "pair_secs"]
    return (
        select_robot_names(robots)
        .join(partner_stats.join(contact_durations, "robot_id"), "robot_id", "left")
        .select(
            "robot_id", "robot_name", *count_columns, "top_partner", "top_partner_secs"
        )
        .fillna(0, [*count_columns, "top_partner_secs"])
    )


def contacts_per_interval(
    samples: DataFrame, intervals: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Count overlapping and newly started encounters, pairs and contact seconds per interval.

    An encounter is counted at its first tick in the interval: the later of the two start times.
    """
    tick = col("timestamp")
    index = build_interval_index(intervals)
    pairs = find_close_pairs(index.narrow(samples, before=1), threshold)
    padded = with_margin(pairs.select(*ROBOT_PAIR_KEY, tick), before=1)
    is_continuation = lag(tick).over(block_window(*ROBOT_PAIR_KEY)).eqNullSafe(tick - 1)
    totals = (
        index.join(drop_padding(padded.withColumn("begins", ~is_continuation)))
        .groupBy("interval_id")
        .agg(
            count_if(col("begins") | (tick == col("start_time"))).alias("encounters"),
            count_if("begins").alias("encounters_begun"),
            count_distinct(*ROBOT_PAIR_KEY).alias("pair_count"),
            F.count("*").alias("pair_secs"),
        )
    )
    labels = intervals.select("interval_id", "event_type")
    return labels.join(totals, "interval_id", "left").fillna(0)


def find_contact_hotspots(
    samples: DataFrame,
    threshold: float = CLOSE_THRESHOLD_CM,
    cell_cm: float = 10.0,
    count: int = 100,
) -> DataFrame:
    """Return the top ``count`` cells by contact seconds, using the lower-id robot's position."""
    sort_order = [desc("pair_secs"), asc("cell_x"), asc("cell_y")]
    rank = (
        row_number()
        .over(Window.orderBy(*sort_order))
        .cast("long")
        .alias("hotspot_rank")
    )
    return (
        find_close_pairs(samples, threshold)
        .groupBy(*grid_cell(cell_cm))
        .agg(
            F.count("*").alias("pair_secs"),
            count_distinct(*ROBOT_PAIR_KEY).alias("pair_count"),
        )
        .orderBy(*sort_order)
        .limit(count)
        .select("cell_x", "cell_y", rank, "pair_secs", "pair_count")
    )


def compute_speed_during_contact(
    samples: DataFrame, threshold: float = CLOSE_THRESHOLD_CM
) -> DataFrame:
    """Return duration and mean speed per robot, split by whether each step started in contact."""
    contact_ticks = build_contact_links(samples, threshold).select(
        explode(array(*ROBOT_PAIR_KEY)).alias("robot_id"),
        col("timestamp").alias("prev_ts"),
        lit(True).alias("accompanied"),
    )
    states = {"contact": isnotnull("accompanied"), "free": isnull("accompanied")}
    secs = {
        state: F.sum(when(condition, col("secs")).otherwise(0))
        for state, condition in states.items()
    }
    distances = {
        state: F.sum(when(condition, col("step_length")))
        for state, condition in states.items()
    }
    return (
        build_segments(samples)
        .join(contact_ticks.distinct(), ["robot_id", "prev_ts"], "left")
        .groupBy("robot_id")
        .agg(
            *[secs[state].alias(f"{state}_secs") for state in states],
            *[
                try_divide(distances[state], secs[state]).alias(f"{state}_speed")
                for state in states
            ],
        )
    )


def _with_robot_names(pairs: DataFrame, robots: DataFrame) -> DataFrame:
    """The pairs of registered robots with their names. A hub's rows are spread by its partners."""
    estimated_rows = estimate_narrow_row_count(robots, "name")
    for side, other_side in ("ab", "ba"):
        names = select_robot_names(robots).toDF(f"robot_{side}", f"name_{side}")
        pairs = skew_safe_join(
            pairs,
            names,
            [f"robot_{side}"],
            f"robot_{other_side}",
            table_rows=estimated_rows,
        )
    return pairs
