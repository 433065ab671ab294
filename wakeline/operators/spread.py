"""Earliest message arrival time for each robot, with at most one hop per tick.

Encounters are partitioned into time-ordered epochs of bounded size (the ``era`` column). In each
iteration the epochs run in parallel, propagating newly improved arrival times through their own
encounters until convergence. A path therefore needs one iteration per epoch it crosses rather than
one per hop, and an epoch is recomputed only if an improved arrival can affect it. Senders and hop
counts are derived from the final arrival times.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.functions.ticks import MAX_TICK, MIN_TICK
from wakeline.operators.proximity import ROBOT_PAIR_KEY, find_close_pairs
from wakeline.plans.components import symmetrise_edges
from wakeline.plans.joins import skew_safe_join
from wakeline.plans.numbering import with_row_number
from wakeline.plans.runs import RunSpec, with_tick_spans
from wakeline.plans.scratch import checkpoint, spool, temporary_spools

ENCOUNTERS_PER_EPOCH = 200_000
MIN_EPOCHS = 4


@temporary_spools()
def message_spread(
    samples: DataFrame,
    robots: DataFrame,
    source: str,
    threshold: float = CLOSE_THRESHOLD_CM,
    era_encounters: int = ENCOUNTERS_PER_EPOCH,
) -> DataFrame:
    """Return the arrival time, sender and hop count for each robot reachable from ``source``.

    If several robots could deliver the message at the same tick, the lowest id is the sender.
    """
    encounters = spool(
        RunSpec(ROBOT_PAIR_KEY).find(
            with_tick_spans(find_close_pairs(samples, threshold))
        )
    )
    epoch_size = min(era_encounters, math.ceil((encounters.count() + 1) / MIN_EPOCHS))
    epoch_edges = with_row_number(
        encounters, ["start_time", *ROBOT_PAIR_KEY], "place"
    ).select(ceil(col("place") / epoch_size).alias("era"), *encounters.columns)
    endpoint_renames = {"robot_a": "sender", "robot_b": "receiver"}
    links = spool(
        symmetrise_edges(epoch_edges, ROBOT_PAIR_KEY).withColumnsRenamed(
            endpoint_renames
        )
    )
    origin = robots.where(col("name") == source).select(col("robot_id").alias("sender"))
    arrivals = _compute_earliest_arrivals(
        links, origin.withColumn("informed_at", lit(MIN_TICK))
    )

    candidate_links = skew_safe_join(
        links, arrivals, ["sender"], "receiver", table_rows=arrivals.count()
    )
    delivery_tick = greatest("start_time", col("informed_at") + 1)
    earliest = F.min(struct(delivery_tick.alias("tick"), "sender"))
    deliveries = (
        candidate_links.where(delivery_tick <= col("end_time"))
        .groupBy(col("receiver").alias("robot_id"))
        .agg(
            earliest["tick"].alias("informed_at"),
            earliest["sender"].alias("informed_by"),
        )
        .join(origin.toDF("robot_id"), "robot_id", "left_anti")
    )
    return checkpoint(_with_hop_counts(deliveries))


def _compute_earliest_arrivals(links: DataFrame, origin: DataFrame) -> DataFrame:
    """Return the earliest arrival per ``sender``. ``was`` tracks the previous iteration's value."""
    active_ranges = links.groupBy("era", "sender").agg(
        F.min("start_time"), F.max("end_time")
    )
    active_ranges = spool(active_ranges.toDF("era", "sender", "start_time", "end_time"))
    informed_at = col("informed_at")
    prev_informed_at = col("was")
    state = origin.withColumns({"was": lit(MAX_TICK), "found_in": lit(0).cast("long")})
    while True:
        affects_epoch = (informed_at < col("end_time")) & (
            prev_informed_at >= col("start_time")
        )
        seeds = active_ranges.join(
            state.where(informed_at < prev_informed_at), "sender"
        )
        seeds = checkpoint(seeds.where(affects_epoch & (col("era") != col("found_in"))))
        if not (
            epochs := [epoch for (epoch,) in seeds.select("era").distinct().collect()]
        ):
            return state.select("sender", "informed_at")

        cogrouped = (
            links.where(col("era").isin(epochs))
            .groupBy("era")
            .cogroup(seeds.groupBy("era"))
        )
        updates = cogrouped.applyInPandas(
            _propagate_arrivals, "sender long, informed_at long, found_in long"
        )
        prev_state = state.withColumn("was", informed_at)
        state = prev_state.unionByName(
            updates.withColumn("was", lit(MAX_TICK))
        ).groupBy("sender")
        state = state.agg(
            F.min(informed_at), F.min(prev_informed_at), min_by("found_in", informed_at)
        )
        state = spool(state.toDF(*prev_state.columns))


def _propagate_arrivals(links: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Return the arrivals the seeds improve in one epoch, using vectorised frontier relaxation."""
    links = links.sort_values("sender")
    robots, first_link_idx, degree = np.unique(
        links["sender"], return_index=True, return_counts=True
    )
    receiver_idx = np.searchsorted(robots, links["receiver"])
    start = links["start_time"].to_numpy()
    end = links["end_time"].to_numpy()
    frontier = np.searchsorted(robots, seeds["sender"])
    initial_arrival = np.full(len(robots), MAX_TICK)
    initial_arrival[frontier] = seeds["informed_at"]

    arrival = initial_arrival.copy()
    while len(frontier):
        counts = degree[frontier]
        offsets = first_link_idx[frontier] - (counts.cumsum() - counts)
        link_idx = np.arange(counts.sum()) + np.repeat(offsets, counts)
        tick = np.maximum(start[link_idx], np.repeat(arrival[frontier], counts) + 1)
        improved = (tick <= end[link_idx]) & (tick < arrival[receiver_idx[link_idx]])
        np.minimum.at(arrival, receiver_idx[link_idx[improved]], tick[improved])
        frontier = np.unique(receiver_idx[link_idx[improved]])
    result = pd.DataFrame(
        {"sender": robots, "informed_at": arrival, "found_in": links["era"].iloc[0]}
    )
    return result[arrival < initial_arrival]


def _with_hop_counts(deliveries: DataFrame) -> DataFrame:
    """Add each robot's hop count from the source, computed by pointer jumping."""
    paths = spool(
        deliveries.withColumns(
            {"hops": lit(1).cast("long"), "above": col("informed_by")}
        )
    )
    row_count = paths.count()
    while not paths.where(isnotnull("above")).isEmpty():
        ancestors = paths.selectExpr(
            "robot_id AS above", "hops AS further_hops", "above AS further"
        )
        paths = skew_safe_join(
            paths, ancestors, ["above"], "robot_id", "left", row_count
        )
        hops = (col("hops") + zeroifnull("further_hops")).alias("hops")
        paths = spool(
            paths.select(*deliveries.columns, hops, col("further").alias("above"))
        )
    return paths.drop("above")
