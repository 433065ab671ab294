"""Convoy detection: sets of robots that stay in the same cluster over consecutive ticks.

Robots have been together since a start tick if and only if they share the same cluster history
since then, so convoys are found by grouping on that history, without enumerating pairs or subsets.
A group qualifies only if its members had different origins (their clusters just before the start);
otherwise it is the continuation of an earlier convoy.

Window partitions hold one convoy's members at one tick, which the output collects into a single
row anyway.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lag,
    lead,
    sequence,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.operators.groups import label_cluster_members
from wakeline.operators.proximity import build_contact_links
from wakeline.plans.blocks import block_window, drop_padding, with_margin
from wakeline.plans.scratch import checkpoint

# Convoys with the same start time are nested or disjoint, so lowest id and size identify them.
CONVOY_KEY = ["start_time", "lowest_id", "robot_count"]

# Active convoys are extended by 2**7 ticks, then 2**11, and so on up to 2**19 per iteration.
INITIAL_HORIZON_BITS = 7
HORIZON_GROWTH_BITS = 4
MAX_HORIZON_BITS = 19


def find_convoys(
    samples: DataFrame,
    threshold: float = CLOSE_THRESHOLD_CM,
    min_robots: int = 3,
    min_secs: int = 10,
) -> DataFrame:
    """Return the maximal convoys: those not contained in another in both members and ticks."""
    if min_robots < 2 or min_secs < 1:
        raise ValueError("A convoy needs at least two robots and one tick.")
    links = build_contact_links(samples, threshold).select(
        "timestamp", "robot_a", "robot_b"
    )
    clusters = checkpoint(label_cluster_members(checkpoint(links)))

    active = checkpoint(_find_initial_convoys(clusters, min_robots, min_secs))
    results = [active]
    duration = min_secs
    horizon_bits = INITIAL_HORIZON_BITS
    while not active.isEmpty():
        results.append(
            checkpoint(_extend_convoys(active, clusters, min_robots, horizon_bits))
        )
        duration += 1 << horizon_bits
        active = results[-1].filter(col("end_time") - col("start_time") + 1 == duration)
        horizon_bits = min(horizon_bits + HORIZON_GROWTH_BITS, MAX_HORIZON_BITS)

    member_ids = sort_array(collect_set("robot_id")).cast("array<string>")
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy(CONVOY_KEY)
        .agg(
            array_join(member_ids, ",").alias("members"),
            F.max("end_time").alias("end_time"),
        )
        .select("members", "start_time", "end_time", "robot_count")
    )


def _find_initial_convoys(
    clusters: DataFrame, min_robots: int, min_secs: int
) -> DataFrame:
    """Return one row per member of each convoy, covering only its first ``min_secs`` ticks."""
    robot_window = block_window("robot_id")
    tick = col("timestamp")
    lookahead = min_secs - 1
    # An unclustered robot uses its own id as its origin, which cannot collide with a cluster id.
    origin = when(
        lag(tick).over(robot_window) == tick - 1, lag("component").over(robot_window)
    )
    candidates = with_margin(clusters, before=1, after=lookahead).withColumns(
        {
            "start_time": tick,
            "end_time": lead(tick, lookahead).over(robot_window),
            "origin": coalesce(origin, "robot_id"),
            "history": collect_list("component").over(
                robot_window.rowsBetween(0, lookahead)
            ),
        }
    )
    contiguous = drop_padding(candidates).filter(col("end_time") - tick == lookahead)
    members = _regroup_members(contiguous, ["start_time", "history"], min_robots)
    return members.select(*CONVOY_KEY, "robot_id", "origin", "end_time")


def _extend_convoys(
    active: DataFrame, clusters: DataFrame, min_robots: int, horizon_bits: int
) -> DataFrame:
    """Extend active convoys, and any they split into, to their last tick within the horizon.

    Histories are compared by the current cluster together with a running 64-bit hash.
    """
    tick, first_tick, last_tick = col("timestamp"), *[
        col("end_time") + n for n in (1, 1 << horizon_bits)
    ]
    bins = sequence(
        shiftright(first_tick, horizon_bits), shiftright(last_tick, horizon_bits)
    )
    member_window = Window.partitionBy(*CONVOY_KEY, "robot_id").orderBy(tick)
    extended = (
        active.withColumn("bin", explode(bins))
        .join(
            clusters.withColumn("bin", shiftright(tick, horizon_bits)),
            ["robot_id", "bin"],
        )
        .filter(tick.between(first_tick, last_tick))
        .withColumn("history", bit_xor(xxhash64(tick, "component")).over(member_window))
        .withColumn("ticks_seen", count("*").over(member_window))
        .filter(col("ticks_seen") == tick - col("end_time"))
    )
    return (
        _regroup_members(
            extended, [*CONVOY_KEY, "timestamp", "component", "history"], min_robots
        )
        .groupBy(*CONVOY_KEY, "robot_id", "origin")
        .agg(F.max(tick).alias("end_time"))
    )


def _regroup_members(
    members: DataFrame, group_keys: list[str], min_robots: int
) -> DataFrame:
    """Keep groups with at least ``min_robots`` members and mixed origins, and rekey their rows."""
    group_window = Window.partitionBy(*group_keys)
    with_stats = members.withColumns(
        {
            "new_lowest": F.min("robot_id").over(group_window),
            "new_count": count("*").over(group_window),
            "mixed": F.min("origin").over(group_window)
            != F.max("origin").over(group_window),
        }
    )
    return with_stats.filter(
        col("mixed") & (col("new_count") >= min_robots)
    ).withColumns({"lowest_id": col("new_lowest"), "robot_count": col("new_count")})
