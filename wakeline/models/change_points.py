"""Propose target intervals by detecting change points in the fleet's speed.

Each robot votes at ticks where its own speed jumps. A tick is a change point when the net vote in
one direction reaches a minimum share of the active robots, reaches a minimum count, and is
statistically significant. The fleet's mean speed would be a poor signal, because it also shifts
whenever a single robot joins, leaves or brakes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.chance import poisson_surprisal
from wakeline.functions.speed import MAX_SPEED_CM_PER_SEC, slow_flag
from wakeline.operators.steps import with_step
from wakeline.plans.blocks import block_window, drop_padding, with_margin
from wakeline.plans.runs import RunSpec
from wakeline.plans.scratch import checkpoint
from wakeline.sources.tables import SAMPLE_COLUMNS

# A speed jump must exceed both this factor and a multiple of the mean change at nearby ticks.
JUMP_FACTOR = 1.15
BASELINE_MULTIPLIER = 3
NEARBY_SECS = 3
# Added to speeds before comparing them, so that a stationary robot's jitter is not seen as a jump.
JITTER_CM_PER_SEC = 0.05
# Acceptable false positive rate per tick when robots' speed jumps are independent.
FALSE_ALARM_RATE = 1e-4


def propose_intervals(
    samples: DataFrame,
    min_agreement: float = 0.3,
    min_robots: int = 3,
    min_secs: int = 5,
    max_pause_secs: int = 15,
    top_speed: float = MAX_SPEED_CM_PER_SEC,
) -> DataFrame:
    """Return one row per interval of steady behaviour, from ``start_time`` to ``end_time``.

    ``agreement`` is the net share of active robots whose speed jumped at the interval's start, and
    ``pace_ratio`` is the geometric mean speed ratio at that tick. Both are null if the interval
    starts the recording or follows a pause. Among change points within ``min_secs`` of each other,
    only the one with the highest support is kept.
    """
    votes = checkpoint(_aggregate_tick_votes(samples, top_speed))
    jump_rate = votes.agg(F.sum("jumps") / F.sum("steps")).first()[0] or 0.0
    expected_votes = col("steps") * jump_rate / 2
    is_significant = poisson_surprisal(col("votes"), expected_votes) >= -math.log(
        FALSE_ALARM_RATE
    )
    is_candidate = (
        (col("agreement") > min_agreement)
        & (col("votes") >= min_robots)
        & is_significant
    )
    ticks = _with_change_points(votes, is_candidate, min_secs, max_pause_secs)

    # Extend each tick back to the previous one unless it starts an interval, so that each interval
    # is a run of contiguous spans.
    tick = col("timestamp")
    is_change = col("is_change")
    continues_interval = ~is_change & (tick - col("prev_ts") <= max_pause_secs)
    spans = ticks.withColumns(
        {
            "start_time": when(continues_interval, col("prev_ts")).otherwise(tick),
            "end_time": tick,
            "agreement": when(is_change, col("agreement")),
            "pace_ratio": when(is_change, col("pace_ratio")),
            "peak_robots": col("steps"),
        }
    )
    max_aggs = dict.fromkeys(["agreement", "pace_ratio", "peak_robots"], F.max)
    speed = col("distance") / col("steps")
    return (
        RunSpec([], {**max_aggs, "steps": F.sum, "distance": F.sum}, max_step=0)
        .find(spans)
        .withColumns({"avg_speed": speed, "is_slower": slow_flag(speed)})
        .drop("distance")
    )


def _aggregate_tick_votes(samples: DataFrame, top_speed: float) -> DataFrame:
    """Aggregate the fleet's valid steps and speed jump votes per tick."""
    track_window = block_window("robot_id")
    step_length = col("step_length")
    jump_size = F.abs("jump")
    is_valid_step = (col("secs") == 1) & (step_length <= top_speed)
    log_speed = when(is_valid_step, log(step_length + JITTER_CM_PER_SEC))
    nearby = track_window.rangeBetween(-NEARBY_SECS, NEARBY_SECS)
    baseline = try_divide(
        F.sum(jump_size).over(nearby) - jump_size, count(jump_size).over(nearby) - 1
    )
    is_jump = (jump_size > math.log(JUMP_FACTOR)) & (
        jump_size > BASELINE_MULTIPLIER * baseline
    )
    padded = with_margin(samples.select(*SAMPLE_COLUMNS), NEARBY_SECS + 2, NEARBY_SECS)
    robot_votes = (
        with_step(padded)
        .withColumn("jump", log_speed - lag(log_speed).over(track_window))
        .withColumn("vote", signum("jump") * when(is_jump, 1).otherwise(0))
    )
    return (
        drop_padding(robot_votes)
        .filter(is_valid_step)
        .groupBy("timestamp")
        .agg(
            count("*").alias("steps"),
            F.sum(step_length).alias("distance"),
            count_if(col("vote") != 0).alias("jumps"),
            F.abs(zeroifnull(F.sum("vote"))).alias("votes"),
            F.abs(zeroifnull(avg("vote"))).alias("agreement"),
            exp(avg("jump")).alias("pace_ratio"),
        )
    )


def _with_change_points(
    ticks: DataFrame, is_candidate: Column, min_secs: int, lookback_secs: int
) -> DataFrame:
    """Add ``is_change`` and ``prev_ts``, the previous tick if it is within ``lookback_secs``."""
    window = block_window()
    support = when(is_candidate, col("agreement") * sqrt("steps")).otherwise(0.0)
    max_before = coalesce(
        F.max(support).over(window.rangeBetween(-min_secs, -1)), lit(0.0)
    )
    max_after = F.max(support).over(window.rangeBetween(0, min_secs))
    is_change = (support > max_before) & (support >= max_after)
    padded = with_margin(ticks, before=max(min_secs, lookback_secs), after=min_secs)
    prev_ts = lag("timestamp").over(window)
    return drop_padding(
        padded.withColumns({"is_change": is_change, "prev_ts": prev_ts})
    )
