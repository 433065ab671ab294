"""Simplify tracks so that interpolating in time reconstructs every position within a tolerance.

Each run of consecutive ticks is split top-down. Runs that fit in one task are split locally.
Longer runs are split in distributed passes until cutting the remaining long spans into fixed-size
chunks adds few extra samples. An active robot's track can be chunked immediately, but chunking
that of a robot parked for a month would retain too many redundant samples.

Splitting is slow only when each split removes just a few samples from the ends of a span. Each
pass therefore proposes a speculative chain of splits from the samples near the endpoints,
validates it against all samples, and applies the longest valid prefix.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from wakeline.functions.geometry import length
from wakeline.functions.ticks import BLOCK_TICKS, tick_to_block, period_start
from wakeline.operators.splitting import split_top_down
from wakeline.plans.batches import flag_group_starts, map_groups
from wakeline.plans.runs import RunSpec, with_tick_spans
from wakeline.plans.scratch import checkpoint, spool, temporary_spools
from wakeline.sources.tables import SAMPLE_COLUMNS, SAMPLE_SCHEMA

MAX_TASK_TICKS = 16_384
SPLITS_PER_PASS = 64
# Chunking is allowed once it adds at most one cut per this many samples that must be retained.
MIN_RETAINED_PER_CUT = 20
BEND_TICKS = 33
ROUNDING_TOLERANCE_CM = 1e-10

SPAN_KEY = ["robot_id", "start_time", "end_time"]
ENDPOINT_COLUMNS = ["start_time", "start_x", "start_y", "end_time", "end_x", "end_y"]
CHUNK_KEY = ["robot_id", "piece"]
LINK_SCHEMA = (
    "robot_id long, chain long, level long, error double,"
    " start_time long, start_x double, start_y double, end_time long, end_x double, end_y double"
)


def simplify_tracks(
    samples: DataFrame, tolerance: float = 0.5, max_task_ticks: int = MAX_TASK_TICKS
) -> DataFrame:
    """Return the samples to retain, including both endpoints of every run of consecutive ticks."""
    samples = samples.select(*SAMPLE_COLUMNS)
    runs = RunSpec(["robot_id"]).find(with_tick_spans(samples))
    cross_block_runs = runs.where(
        tick_to_block("start_time") != tick_to_block("end_time")
    )
    unsplit_runs = spool(cross_block_runs.withColumn("straight", lit(False)))
    spans = _split_long_spans(samples, unsplit_runs, tolerance, max_task_ticks)

    tick = col("timestamp")
    start = col("start_time")
    is_redundant = col("straight") & (tick > start) & (tick < col("end_time"))
    block_start = period_start("timestamp", BLOCK_TICKS)
    chunk_start = coalesce(tick - (tick - start) % max_task_ticks, block_start)
    chunks = (
        _join_samples_to_spans(samples, spans, "left")
        .where(~is_redundant.eqNullSafe(True))
        .select(*SAMPLE_COLUMNS, chunk_start.alias("piece"))
    )
    retained = map_groups(
        chunks,
        CHUNK_KEY,
        ["timestamp"],
        partial(_simplify_batch, tolerance),
        SAMPLE_SCHEMA,
    )
    # Deduplicate after splitting, since both halves of a span include the split point.
    return retained if spans is unsplit_runs else retained.distinct()


@temporary_spools()
def _split_long_spans(
    samples: DataFrame, spans: DataFrame, tolerance: float, max_task_ticks: int
) -> DataFrame:
    """Split spans at their max-error sample, or mark them ``straight``, until chunking is cheap."""
    cuts_per_span = floor((col("end_time") - col("start_time")) / max_task_ticks)
    is_long = ~col("straight") & (cuts_per_span > 0)

    def is_cheap_to_chunk(subspans: DataFrame, min_retained: int) -> bool:
        span_count, cut_count = subspans.agg(
            count("*"), F.sum(when(is_long, cuts_per_span))
        ).first()
        return (cut_count or 0) * MIN_RETAINED_PER_CUT <= max(min_retained, span_count)

    if is_cheap_to_chunk(spans, 0) or is_cheap_to_chunk(
        spans, bend_count := _count_bends(samples, tolerance)
    ):
        return spans
    subspans = spans.where(is_long)
    samples = spool(_join_samples_to_spans(samples, subspans, "left_semi"))
    for endpoint in ("start", "end"):
        positions = samples.toDF(
            "robot_id", f"{endpoint}_time", f"{endpoint}_x", f"{endpoint}_y"
        )
        subspans = subspans.join(positions, ["robot_id", f"{endpoint}_time"])
    subspans = spool(subspans)
    while not is_cheap_to_chunk(subspans, bend_count):
        new_subspans = _apply_speculative_splits(
            samples, subspans.where(is_long), tolerance, max_task_ticks
        )
        subspans = spool(subspans.where(~is_long).unionByName(new_subspans))
    return checkpoint(
        spans.where(~is_long).unionByName(subspans.select(*spans.columns))
    )


def _count_bends(samples: DataFrame, tolerance: float) -> int:
    """Count windows containing a bend, a lower bound on the samples any valid result retains.

    If a window's midpoint is more than twice the tolerance from the chord between its endpoints, no
    single line fits all three within tolerance, so a sample inside the window must be retained.
    """
    window_start = period_start("timestamp", BEND_TICKS)
    offset = col("timestamp") - window_start
    weight = when(offset.isin(0, BEND_TICKS - 1), -0.5).when(
        offset == BEND_TICKS // 2, 1.0
    )
    midpoint_error = length(
        F.sum(weight * col("x_coord")), F.sum(weight * col("y_coord"))
    )
    has_bend = (count("*") == BEND_TICKS) & (midpoint_error > 2 * tolerance)
    return (
        samples.groupBy("robot_id", window_start)
        .agg(has_bend.alias("bent"))
        .where("bent")
        .count()
    )


def _apply_speculative_splits(
    samples: DataFrame, spans: DataFrame, tolerance: float, margin_ticks: int
) -> DataFrame:
    """Return the subspans left by each span's first split and its validated speculative splits."""
    tick = col("timestamp")
    error = _error_from_chord()
    level = col("level")
    is_near_endpoint = (
        least(tick - col("start_time"), col("end_time") - tick) <= margin_ticks
    )
    candidates = (
        _join_samples_to_spans(samples, spans, "inner")
        .groupBy(
            "robot_id",
            *ENDPOINT_COLUMNS,
            when(is_near_endpoint, tick).alias("own_group"),
        )
        .agg(*[max_by(name, error).alias(name) for name in SAMPLE_COLUMNS[1:]])
        .drop("own_group")
    )
    propose_chains = partial(_propose_split_chains, tolerance)
    links = spool(
        map_groups(candidates, SPAN_KEY, ["timestamp"], propose_chains, LINK_SCHEMA)
    )

    samples_to_check = _join_samples_to_spans(
        samples, links.where((level > 0) & isnotnull("error")), "inner"
    )
    violations = samples_to_check.where(error > col("error") + ROUNDING_TOLERANCE_CM)
    first_invalid_levels = violations.groupBy("robot_id", "chain").agg(
        F.min(level).alias("wrong_level")
    )
    is_valid = isnull("wrong_level") | (level < col("wrong_level"))
    is_split = (is_valid & (col("error") > tolerance)).eqNullSafe(True)
    return (
        links.join(first_invalid_levels, ["robot_id", "chain"], "left")
        .where((is_valid | (level == col("wrong_level"))) & ~is_split)
        .select(
            "robot_id",
            *ENDPOINT_COLUMNS,
            (is_valid & isnotnull("error")).alias("straight"),
        )
    )


def _error_from_chord() -> Column:
    fraction = (col("timestamp") - col("start_time")) / (
        col("end_time") - col("start_time")
    )

    def residual(axis: str) -> Column:
        start = col(f"start_{axis}")
        end = col(f"end_{axis}")
        return col(f"{axis}_coord") - (start + (end - start) * fraction)

    return length(residual("x"), residual("y"))


def _propose_split_chains(tolerance: float, suspects: pd.DataFrame) -> pd.DataFrame:
    """Split each span at its max-error candidate in ``suspects``, then repeat on the longer half.

    Each evaluated span is returned with the maximum ``error`` among its candidates. Unevaluated
    spans, such as the shorter halves, have a null ``error``.
    """
    links = []
    for (robot_id, chain_id, _), span in suspects.groupby(SPAN_KEY):
        tick, x, y = (span[name].to_numpy() for name in SAMPLE_COLUMNS[1:])
        endpoints = [span[name].iloc[0] for name in ENDPOINT_COLUMNS]
        start, end = endpoints[:3], endpoints[3:]
        for level in range(SPLITS_PER_PASS):
            fraction = (tick - start[0]) / (end[0] - start[0])
            residuals = [
                v - (a + (b - a) * fraction)
                for v, a, b in zip((x, y), start[1:], end[1:])
            ]
            errors = np.nan_to_num(np.hypot(*residuals)) * (
                (fraction > 0) & (fraction < 1)
            )
            max_error_idx = errors.argmax()
            links.append(
                (robot_id, chain_id, level, errors[max_error_idx], *start, *end)
            )
            if errors[max_error_idx] <= tolerance:
                break
            split_point = [tick[max_error_idx], x[max_error_idx], y[max_error_idx]]
            if split_point[0] - start[0] < end[0] - split_point[0]:
                shorter_half, start = start + split_point, split_point
            else:
                shorter_half, end = split_point + end, split_point
            links.append((robot_id, chain_id, level + 1, None, *shorter_half))
        else:
            links.append((robot_id, chain_id, SPLITS_PER_PASS, None, *start, *end))
    return pd.DataFrame(
        links, columns=["robot_id", "chain", "level", "error", *ENDPOINT_COLUMNS]
    )


def _join_samples_to_spans(samples: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Range-join samples to their spans, keyed by block to spread long spans across partitions."""
    blocks = explode(sequence(tick_to_block("start_time"), tick_to_block("end_time")))
    spans_by_block = spans.withColumn("block", blocks).withColumnRenamed(
        "robot_id", "owner"
    )
    join_condition = (
        (col("robot_id") == col("owner"))
        & (tick_to_block() == col("block"))
        & col("timestamp").between(col("start_time"), col("end_time"))
    )
    return samples.join(spans_by_block, join_condition, how)


def _simplify_batch(tolerance: float, samples: pd.DataFrame) -> pd.DataFrame:
    tick, x, y = (
        samples[name].to_numpy() for name in ("timestamp", "x_coord", "y_coord")
    )
    is_run_start = flag_group_starts(samples, CHUNK_KEY)
    is_run_start[1:] |= np.diff(tick) != 1

    def interpolation_error(
        idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        fraction = (idx - start) / (end - start)
        return np.hypot(
            *(v[idx] - (v[start] + (v[end] - v[start]) * fraction) for v in (x, y))
        )

    return samples.loc[
        split_top_down(is_run_start, interpolation_error, tolerance),
        list(SAMPLE_COLUMNS),
    ]
