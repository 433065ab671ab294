"""Find short movement patterns (motifs) that recur across robots.

The trailing window at each sample is split into legs and encoded as a symbolic word: the turns
between consecutive legs, plus the overall change in speed. The encoding uses only angles and
ratios, so it is invariant to position and heading, and counting words replaces pairwise window
comparison. Among overlapping windows, only the one with the largest total turn angle counts as an
occurrence (non-maximum suppression). Its leading and trailing neutral turns are trimmed, so that
shifted fragments of one manoeuvre are not reported as duplicates.
"""

import math
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    isnotnull,
    struct,
    when,
)

from wakeline.functions.chance import poisson_surprisal
from wakeline.functions.speed import MAX_SPEED_CM_PER_SEC
from wakeline.plans.batches import flag_group_starts, map_groups
from wakeline.plans.blocks import drop_padding, with_margin
from wakeline.plans.scratch import checkpoint
from wakeline.sources.tables import SAMPLE_COLUMNS

# Encoding symbols. A word is an integer whose digits are the indices of the pace and the turns.
TURNS = (
    "straight",
    "left",
    "hard left",
    "right",
    "hard right",
    "wait",
    "stop",
    "start",
)
PACES = ("steady", "faster", "slower")
NEUTRAL_TURNS = ("straight", "wait")

LEG_COUNT = 5
STRAIGHT_DEGREES = 20
HARD_TURN_DEGREES = 70
PACE_CHANGE_FACTOR = 1.5
STATIONARY_CM_PER_SEC = 0.05

BLOCK_KEY = ["robot_id", "block"]
WINDOW_SCHEMA = "robot_id long, block long, timestamp long, word long, speed double, is_peak boolean"
# Bonferroni-corrected over all possible words, for a 1% false positive rate per recording.
SIGNIFICANCE_THRESHOLD = math.log(100 * len(PACES) * len(TURNS) ** (LEG_COUNT - 1))


def find_recurring_manoeuvres(
    samples: DataFrame,
    leg_secs: int = 3,
    min_robots: int = 3,
    top_speed: float = MAX_SPEED_CM_PER_SEC,
) -> DataFrame:
    """Return the patterns shared by at least ``min_robots`` robots, most significant first.

    ``expected`` is the pattern's expected count if the fleet's turns were independent, and
    ``score`` is the Poisson surprisal of its ``occurrences`` given that count. Stationary and
    straight-line windows are excluded, as are windows with a gap or an outlier.
    """
    window_secs = LEG_COUNT * leg_secs
    padded = with_margin(
        samples.select(*SAMPLE_COLUMNS), before=2 * window_secs, after=window_secs
    )
    encode = partial(_encode_windows, leg_secs, top_speed)
    counts = checkpoint(
        drop_padding(
            map_groups(padded, BLOCK_KEY, ["timestamp"], encode, WINDOW_SCHEMA)
        )
        .groupBy("word", when(col("is_peak"), col("robot_id")).alias("robot_id"))
        .agg(
            F.count("*").alias("windows"),
            F.sum("speed").alias("speeds"),
            (F.min("timestamp") - window_secs).alias("start_time"),
        )
    )
    # Safe to collect and broadcast: both have at most one row per possible word.
    pattern_lookup = _build_pattern_lookup(
        dict(counts.groupBy("word").sum("windows").collect())
    )
    pattern_lookup = broadcast(samples.sparkSession.createDataFrame(pattern_lookup))

    example = F.min(struct("start_time", "robot_id"))
    score = poisson_surprisal(col("occurrences"), col("expected"))
    return (
        counts.where(isnotnull("robot_id"))
        .join(pattern_lookup, "word")
        .groupBy("turns", "pace")
        .agg(
            count_distinct("robot_id").alias("robot_count"),
            F.sum("windows").alias("occurrences"),
            F.max("expected").alias("expected"),
            (F.sum("speeds") / F.sum("windows")).alias("avg_speed"),
            example["robot_id"].alias("example_robot_id"),
            example["start_time"].alias("example_start_time"),
        )
        .where(col("robot_count") >= min_robots)
        .withColumns(
            {"score": score, "is_significant": score >= SIGNIFICANCE_THRESHOLD}
        )
        .orderBy(desc("score"), "turns", "pace")
    )


def _build_pattern_lookup(word_counts: dict[int, int]) -> pa.Table:
    """Map each word to its pattern and that pattern's expected count under independence."""
    place_values = len(TURNS) ** np.arange(LEG_COUNT)
    digit_counts = [Counter() for _ in place_values]
    for word, count in word_counts.items():
        for counter, digit in zip(digit_counts, word // place_values % len(TURNS)):
            counter[digit] += count

    total = max(sum(word_counts.values()), 1)
    entries = []
    for digits in product(range(len(PACES)), *[range(len(TURNS))] * (LEG_COUNT - 1)):
        turns = [TURNS[digit] for digit in digits[1:]]
        if non_neutral_idx := [
            i for i, turn in enumerate(turns) if turn not in NEUTRAL_TURNS
        ]:
            expected = total * math.prod(
                counter[d] / total for counter, d in zip(digit_counts, digits)
            )
            trimmed = ", ".join(turns[non_neutral_idx[0] : non_neutral_idx[-1] + 1])
            entries.append(
                (int(place_values @ digits), trimmed, PACES[digits[0]], expected)
            )
    lookup = pd.DataFrame(entries, columns=["word", "turns", "pace", "expected"])
    lookup["expected"] = lookup.groupby(["turns", "pace"])["expected"].transform("sum")
    return pa.Table.from_pandas(lookup)


def _encode_windows(
    leg_secs: int, top_speed: float, samples: pd.DataFrame
) -> pd.DataFrame:
    """Encode each window in sorted blocks as a word, and flag local maxima of total turn angle."""
    window_secs = LEG_COUNT * leg_secs
    ticks = samples["timestamp"].to_numpy()
    run_ids = np.cumsum(
        flag_group_starts(samples, BLOCK_KEY) | (np.diff(ticks, prepend=0) != 1)
    )
    ends = np.flatnonzero(run_ids[window_secs:] == run_ids[:-window_secs]) + window_secs

    position = samples["x_coord"].to_numpy() + 1j * samples["y_coord"].to_numpy()
    leg_endpoints = position[np.arange(-window_secs, 1, leg_secs)[:, None] + ends]
    velocities = np.diff(leg_endpoints, axis=0) / leg_secs
    max_leg_speed = np.abs(velocities).max(axis=0)
    is_valid = (max_leg_speed >= STATIONARY_CM_PER_SEC) & (max_leg_speed <= top_speed)
    ends = ends[is_valid]
    velocities = velocities[:, is_valid]
    speeds = np.abs(velocities)
    turns, degrees = _classify_turns(velocities, speeds < STATIONARY_CM_PER_SEC)

    total_degrees = pd.Series(0.0, range(len(samples)))
    total_degrees[ends] = degrees.sum(axis=0).round(6)
    max_before = (
        total_degrees.rolling(window_secs, min_periods=1).max().shift(fill_value=0)
    )
    max_after = total_degrees[::-1].rolling(window_secs, min_periods=1).max()[::-1]
    return samples.loc[ends, [*BLOCK_KEY, "timestamp"]].assign(
        word=len(TURNS) ** np.arange(LEG_COUNT)
        @ np.vstack([_classify_pace(speeds), turns]),
        speed=speeds.mean(axis=0),
        is_peak=(
            (total_degrees > max_before) & (total_degrees >= max_after)
        ).to_numpy()[ends],
    )


def _classify_pace(speeds: np.ndarray) -> np.ndarray:
    first, last = speeds[0], speeds[-1]
    cases = {
        "faster": last > PACE_CHANGE_FACTOR * first + STATIONARY_CM_PER_SEC,
        "slower": first > PACE_CHANGE_FACTOR * last + STATIONARY_CM_PER_SEC,
    }
    return _select_first_match(PACES, cases, "steady")


def _classify_turns(
    velocities: np.ndarray, is_stationary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each turn's type and size in degrees. Stops and starts get the hard-turn angle."""
    angle = np.angle(velocities[1:] * velocities[:-1].conj(), deg=True)
    cases = {
        "wait": is_stationary[:-1] & is_stationary[1:],
        "stop": is_stationary[1:],
        "start": is_stationary[:-1],
        "hard left": angle > HARD_TURN_DEGREES,
        "left": angle > STRAIGHT_DEGREES,
        "hard right": angle < -HARD_TURN_DEGREES,
        "right": angle < -STRAIGHT_DEGREES,
    }
    stationary_cases = [cases["wait"], cases["stop"] | cases["start"]]
    return _select_first_match(TURNS, cases, "straight"), np.select(
        stationary_cases, [0, HARD_TURN_DEGREES], np.abs(angle)
    )


def _select_first_match(
    labels: tuple[str, ...], cases: dict[str, np.ndarray], default: str
) -> np.ndarray:
    return np.select(
        list(cases.values()), list(map(labels.index, cases)), labels.index(default)
    )
