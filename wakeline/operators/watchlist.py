"""Batch comparison of the robot pairs on a watchlist.

Duplicate requests are computed once. In each pair, the robot that appears in fewer requests is the
lead. Only the lead's samples are replicated per request, and only for blocks in which the other
robot also has samples. A robot that appears in every request therefore stays on the lookup side of
the join and causes no fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nanvl,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
)

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM, is_close, squared_length
from wakeline.functions.ticks import tick_to_block
from wakeline.operators.regions import REGION_COLUMNS, find_regions
from wakeline.plans.blocks import with_margin
from wakeline.plans.joins import (
    skew_safe_join,
    estimate_narrow_row_count,
    fits_broadcast,
    with_join_hint,
)
from wakeline.plans.scratch import checkpoint
from wakeline.sources.tables import SAMPLE_COLUMNS

PAIR_KEY = ["lead_id", "other_id"]
COMPARISON_KEY = [*PAIR_KEY, "threshold"]
ORIENTED_COMPARISON_KEY = [*COMPARISON_KEY, "swapped"]
OTHER_BLOCK_KEY = ["other_id", "block"]
OTHER_POSITION_RENAMES = {"x_coord": "other_x", "y_coord": "other_y"}


def resolve_requests(watch_pairs: DataFrame, robots: DataFrame) -> DataFrame:
    """The requests that name two different registered robots, computed once.

    ``swapped`` says that the lead is ``name_b``. A null or NaN threshold becomes the default.
    """
    requested_names = watch_pairs.select(
        explode(array("name_a", "name_b")).alias("name")
    )
    request_counts = robots.join(
        requested_names.groupBy("name").count(), "name"
    ).select("name", struct("count", "robot_id"))
    threshold = nanvl(
        coalesce("threshold", lit(CLOSE_THRESHOLD_CM)), lit(CLOSE_THRESHOLD_CM)
    )
    requests = watch_pairs.filter(col("name_a") != col("name_b"))
    estimated_rows = estimate_narrow_row_count(robots, "name")
    for side in "ab":
        name = f"name_{side}"
        requests = skew_safe_join(
            requests,
            request_counts.toDF(name, side),
            [name],
            "pair_id",
            table_rows=estimated_rows,
        )
    return checkpoint(
        requests.select(
            "pair_id",
            least("a", "b")["robot_id"].alias("lead_id"),
            greatest("a", "b")["robot_id"].alias("other_id"),
            threshold.alias("threshold"),
            (col("b") < col("a")).alias("swapped"),
        )
    )


def join_pairs_on_tick(
    df: DataFrame, pairs: DataFrame, renames: Mapping[str, str] = OTHER_POSITION_RENAMES
) -> DataFrame:
    """Inner join the two robots' rows on tick for each distinct row of ``pairs``.

    The value columns in ``renames`` keep their names for the lead and are renamed for the other robot.
    """
    leads, others = _prepare_join_sides(
        df.select("robot_id", "timestamp", *renames), pairs
    )
    return leads.join(
        others.withColumnsRenamed(dict(renames)), ["timestamp", *OTHER_BLOCK_KEY]
    )


def find_oriented_regions(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the regions of each distinct comparison, with bounding boxes around ``name_a``."""
    comparisons = requests.filter(col("threshold") > 0).select(ORIENTED_COMPARISON_KEY)
    close_pairs = join_pairs_on_tick(samples, comparisons).filter(
        is_close(col("threshold"))
    )
    robot_a_position = {
        lead: when(col("swapped"), col(other)).otherwise(col(lead))
        for lead, other in OTHER_POSITION_RENAMES.items()
    }
    return find_regions(
        close_pairs.withColumns(robot_a_position), ORIENTED_COMPARISON_KEY
    )


def find_watched_regions(
    samples: DataFrame, robots: DataFrame, watch_pairs: DataFrame
) -> DataFrame:
    """Return each request's contiguous close periods, with the first robot's bounding box in each."""
    requests = resolve_requests(watch_pairs, robots)
    regions = find_oriented_regions(samples, requests).join(
        requests, ORIENTED_COMPARISON_KEY
    )
    return regions.select("pair_id", *REGION_COLUMNS)


def compute_watched_durations(
    samples: DataFrame, robots: DataFrame, watch_pairs: DataFrame
) -> DataFrame:
    """Count the seconds each pair was sampled together and was close. Invalid requests get zeros."""
    requests = resolve_requests(watch_pairs, robots)
    totals = (
        join_pairs_on_tick(samples, requests.select(COMPARISON_KEY))
        .groupBy(COMPARISON_KEY)
        .agg(
            count("*").alias("shared_secs"),
            count_if(is_close(col("threshold"))).alias("close_secs"),
        )
    )
    return (
        watch_pairs.select("pair_id")
        .join(requests.join(totals, COMPARISON_KEY), "pair_id", "left")
        .select("pair_id", "shared_secs", "close_secs")
        .fillna(0)
        .withColumn("close_share", try_divide("close_secs", "shared_secs"))
    )


def find_closest_approach(
    samples: DataFrame, robots: DataFrame, watch_pairs: DataFrame
) -> DataFrame:
    """Return each pair's minimum distance, its earliest tick and the first robot's position then."""
    requests = resolve_requests(watch_pairs, robots)
    squared_distance = squared_length(
        *[col(lead) - col(other) for lead, other in OTHER_POSITION_RENAMES.items()]
    )
    candidate = struct(
        squared_distance.alias("squared"),
        "timestamp",
        *OTHER_POSITION_RENAMES,
        *OTHER_POSITION_RENAMES.values(),
    )
    closest = (
        join_pairs_on_tick(samples, requests.select(PAIR_KEY))
        .groupBy(PAIR_KEY)
        .agg(F.min(candidate))
    )
    best = col("best")
    return requests.join(closest.toDF(*PAIR_KEY, "best"), PAIR_KEY).select(
        "pair_id",
        best["timestamp"].alias("timestamp"),
        sqrt(best["squared"]).alias("distance"),
        *[
            when(col("swapped"), best[other]).otherwise(best[lead]).alias(lead)
            for lead, other in OTHER_POSITION_RENAMES.items()
        ],
    )


def follower_lag(
    samples: DataFrame, robots: DataFrame, watch_pairs: DataFrame, max_lag: int = 10
) -> DataFrame:
    """Return the lag that best aligns each pair's tracks. It is positive if ``name_b`` follows.

    Ties are broken by smallest absolute lag, then in favour of the positive lag. Samples are joined
    on short time bins, so a single join evaluates all lags.
    """
    requests = resolve_requests(watch_pairs, robots)
    comparisons = requests.filter(col("threshold") > 0).select(COMPARISON_KEY)
    leads, others = _prepare_join_sides(
        samples.select(*SAMPLE_COLUMNS), comparisons, max_lag
    )
    tick = col("timestamp")
    bin_bits = (2 * max_lag).bit_length()
    candidate_bins = sequence(
        *[shiftright(tick + lag, bin_bits) for lag in (-max_lag, max_lag)]
    )
    others = others.withColumn("bin", explode(candidate_bins)).withColumnsRenamed(
        {"timestamp": "other_ts", **OTHER_POSITION_RENAMES}
    )
    match_counts = (
        leads.withColumn("bin", shiftright(tick, bin_bits))
        .join(others, ["bin", *OTHER_BLOCK_KEY])
        .withColumn("lag", col("other_ts") - tick)
        .filter((F.abs("lag") <= max_lag) & is_close(col("threshold")))
        .groupBy(*COMPARISON_KEY, "lag")
        .count()
    )
    lag = when(col("swapped"), -col("lag")).otherwise(col("lag"))
    return (
        requests.join(match_counts, COMPARISON_KEY)
        .groupBy("pair_id")
        .agg(
            max_by(lag, struct("count", -F.abs(lag), lag)).alias("best_lag"),
            F.max("count").alias("matched_secs"),
            F.max(when(lag == 0, col("count")).otherwise(0)).alias("close_secs"),
        )
    )


def _prepare_join_sides(
    df: DataFrame, pairs: DataFrame, margin: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the lead's rows replicated per distinct pair, and the lookup rows for the other robot.

    Only blocks within ``margin`` ticks of both robots are needed. If there are few, as with a short
    watchlist over a large fleet, a broadcast semi join drops the other rows before the shuffle.
    """
    padded = with_margin(df, margin, margin)
    robot_blocks = padded.select("robot_id", "block").distinct()
    shared_blocks = checkpoint(
        pairs.distinct()
        .join(robot_blocks.toDF("lead_id", "block"), "lead_id")
        .join(robot_blocks.toDF(*OTHER_BLOCK_KEY), OTHER_BLOCK_KEY)
    )
    row_count = shared_blocks.count()
    leads = df.withColumnRenamed("robot_id", "lead_id").withColumn(
        "block", tick_to_block()
    )
    others = padded.withColumnRenamed("robot_id", "other_id")
    if fits_broadcast(row_count):
        others = others.join(broadcast(shared_blocks), OTHER_BLOCK_KEY, "left_semi")
    return leads.join(
        with_join_hint(shared_blocks, row_count), ["lead_id", "block"]
    ), others.hint("merge")
