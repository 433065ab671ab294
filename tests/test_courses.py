"""Correctness and shuffle volume tests for operators that pair the steps of two robots."""

import random
import re
from itertools import combinations

import pytest

from tests.support.frames import SAMPLES, assert_same_rows, make_df, collect_rows
from wakeline.functions.ticks import BLOCK_TICKS, MAX_TICK, MIN_TICK
from wakeline.operators import courses
from wakeline.plans import joins
from wakeline.plans.buckets import SHARD_ROWS


def make_random_walks(seed, robots, groups, ticks, missing):
    """Generate random walks in widely separated groups, with missing ticks and injected outliers."""
    rng, samples = random.Random(seed), []
    for robot in range(robots):
        x, y = (robot % groups * 1003 + rng.randint(-16, 16) / 4 for _ in "xy")
        for tick in ticks:
            x, y = (coord + rng.randint(-3, 3) / 4 for coord in (x, y))
            outlier_offset = rng.choice([10, 20, 40]) if rng.random() < 0.01 else 0
            if rng.random() >= missing:
                samples.append((robot, tick, x + outlier_offset, y))
    return samples


def brute_force_warnings(samples, horizon, threshold):
    positions = {(robot, tick): position for robot, tick, *position in samples}

    def is_close(pos_a, pos_b):
        return (
            pos_a
            and pos_b
            and all(abs(p - q) < threshold for p, q in zip(pos_a, pos_b))
        )

    def extrapolate(robot, tick, secs):
        return [
            curr + secs * (curr - prev)
            for curr, prev in zip(positions[robot, tick], positions[robot, tick - 1])
        ]

    for tick in {tick for _, tick in positions}:
        robots_with_velocity = sorted(
            robot
            for robot, t in positions
            if t == tick and (robot, tick - 1) in positions
        )
        for a, b in combinations(robots_with_velocity, 2):
            secs = [
                k
                for k in range(horizon + 1)
                if is_close(extrapolate(a, tick, k), extrapolate(b, tick, k))
            ]
            if secs and secs[0] > 0:
                future_ticks = range(tick + 1, tick + horizon + 1)
                contact_ticks = [
                    t
                    for t in future_ticks
                    if is_close(positions.get((a, t)), positions.get((b, t)))
                ]
                yield tick, a, b, secs[0], min(contact_ticks, default=None)


@pytest.fixture
def shuffled_rows(capsys):
    def count_shuffled_rows(df):
        """Count the rows that the query plan shuffles. A reused exchange is counted once."""
        df.collect()
        df.explain("formatted")
        stage_pattern = r"ShuffleQueryStage .*rowCount=(.+)\)\n.*- Exchange"
        return sum(map(float, re.findall(stage_pattern, capsys.readouterr().out)))

    return count_shuffled_rows


@pytest.mark.parametrize(
    "operator, most",
    [
        (courses.collision_courses, 2),
        (courses.alignment_by_distance, 2),
        # These bounding boxes span eleven ticks, so a third of them fall into two time buckets.
        (courses.path_crossings, 2.6),
    ],
)
def test_pairs_steps_in_one_shuffle_when_broadcast_is_disabled(
    many_partitions, monkeypatch, shuffled_rows, operator, most
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    samples = make_random_walks(1, robots=60, groups=20, ticks=range(64), missing=0.02)
    result_df = operator(make_df(many_partitions, SAMPLES, samples))
    assert 0.9 < shuffled_rows(result_df) / len(samples) < most


def test_skewed_cell_does_not_reshuffle_other_cells(spark, shuffled_rows):
    samples = make_random_walks(
        2, robots=100, groups=50, ticks=range(300), missing=0.02
    )
    skewed_samples = [
        (-robot, tick, 9.0, 9.0)
        for robot in range(1, 2 * SHARD_ROWS)
        for tick in (-9, -8)
    ]
    result_df = courses.collision_courses(
        make_df(spark, SAMPLES, samples + skewed_samples)
    )
    assert 0.9 < shuffled_rows(result_df) / len(samples + skewed_samples) < 2


@pytest.mark.parametrize("horizon, threshold", [(1, 1.0), (5, 1.0), (8, 2.5)])
def test_finds_warnings_and_contacts_across_gaps_and_block_boundaries(
    spark, horizon, threshold
):
    starts = [MIN_TICK, -10, BLOCK_TICKS - 10, MAX_TICK - 19]
    ticks = [start + n for start in starts for n in range(20)]
    samples = make_random_walks(3, robots=30, groups=1, ticks=ticks, missing=0.25)
    expected = list(brute_force_warnings(samples, horizon, threshold))
    assert {
        contact_tick - tick for tick, *_, contact_tick in expected if contact_tick
    } == set(range(1, horizon + 1))

    incomplete = [
        (None, 1, 0.0, 0.0),
        (40, None, 0.0, 0.0),
        (41, 1, None, 0.0),
        (41, 2, 0.0, 0.0),
    ]
    samples_df = make_df(spark, SAMPLES, samples + samples[::7] + incomplete)
    assert_same_rows(
        courses.collision_courses(samples_df, horizon, threshold), expected
    )


def test_finds_next_contact_despite_conflicting_positions_at_warning_tick(spark):
    samples = []
    for stationary_id, y, conflicting_xs in (
        (1, 0.0, (2.0, 0.5)),
        (3, 50.0, (0.5, 2.0)),
    ):
        samples += [(stationary_id, tick, 0.0, y) for tick in (1, 2, 3)]
        samples += [
            (stationary_id + 1, tick, x, y)
            for tick, x in zip((1, 2, 2, 3), (4.0, *conflicting_xs, 0.0))
        ]
    result_df = courses.collision_courses(make_df(spark, SAMPLES, samples))
    assert set(collect_rows(result_df.drop("robot_a", "robot_b"))) == {(2, 1, 3)}


@pytest.mark.parametrize(
    "words, most", [(1, 10_000), (100, 1700), (joins.FILTER_WORDS, 1001)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    probe_df = spark.range(-5000, 5000).selectExpr("id", "id % 7 AS other")
    build_df = probe_df.filter("id % 10 = 0")
    candidates = collect_rows(
        joins.bloom_prefilter(probe_df, build_df.union(build_df), ["id", "other"])
    )
    assert set(candidates) >= set(collect_rows(build_df))
    assert len(set(candidates)) == len(candidates) <= most
