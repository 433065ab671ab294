"""Test the operators' large-data paths with dense clusters, long chains and long trajectories."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import brute_force
from tests.support.frames import SAMPLES, assert_same_rows, make_df, collect_rows
from wakeline.functions.ticks import BLOCK_TICKS
from wakeline.models.kalman import KalmanModel, filter_tracks
from wakeline.operators import (
    groups,
    hulls,
    neighbours,
    proximity,
    routes,
    simplify,
    spread,
)
from wakeline.operators.centrality import compute_contact_rank
from wakeline.operators.constraints import audit_constraints
from wakeline.operators.convoys import find_convoys
from wakeline.plans.boxes import find_overlapping_boxes
from wakeline.plans.scratch import spool
from wakeline.sources.tables import ROBOTS, TARGET_INTERVALS, TRAJECTORIES


def make_random_samples(seed, robots=70, ticks=25):
    """Generate positions in tenths, so float differences fall just above or below whole cm."""
    rng = random.Random(seed)
    return [
        (robot, tick, *[rng.randint(-2 * tick, 2 * tick) / 10 for _ in "xy"])
        for robot in range(robots)
        for tick in range(ticks)
    ]


@pytest.mark.parametrize("threshold", [0.3, 1.0])
def test_sharded_tiles_find_every_close_pair_once(spark, threshold):
    samples = make_random_samples(1)
    actual = proximity.find_close_pairs(
        make_df(spark, SAMPLES, samples), threshold, shard_rows=8
    )
    by_tick = brute_force.find_contacts(samples, threshold)
    expected = [(tick, *pair) for tick, pairs in by_tick.items() for pair in pairs]
    assert_same_rows(actual.select("timestamp", "robot_a", "robot_b"), expected)


@pytest.mark.parametrize("shard_rows", [1, 16])
def test_contact_links_preserve_connected_components_in_dense_tiles(spark, shard_rows):
    samples = make_random_samples(2, ticks=40)
    links = defaultdict(list)
    actual = proximity.build_contact_links(
        make_df(spark, SAMPLES, samples), shard_rows=shard_rows
    )
    for tick, a, b, *_ in collect_rows(actual):
        links[tick].append((min(a, b), max(a, b)))
    for tick, pairs in brute_force.find_contacts(samples).items():
        assert set(links[tick]) <= set(pairs)
        assert brute_force.components(links[tick]) == brute_force.components(pairs)


def test_dense_cluster_is_linked_without_enumerating_all_pairs(spark):
    count = 30_000
    df = make_df(
        spark, SAMPLES, [(n, 1, n / count - 0.5, n / count - 0.5) for n in range(count)]
    )
    assert proximity.build_contact_links(df).count() < 2 * count
    assert [row[:3] for row in collect_rows(groups.find_tick_clusters(df))] == [
        (1, 0, count)
    ]


def test_reducing_multiple_positions_per_robot_and_tick_preserves_contacts(spark):
    rng = random.Random(9)
    positions = [
        (robot, tick, x + rng.randint(-5, 5) / 10, y + rng.randint(-5, 5) / 10)
        for robot, tick, x, y in make_random_samples(9, robots=4) * 20
    ]
    expected = {
        (tick, a, b)
        for tick, pairs in brute_force.find_contacts(positions).items()
        for a, b in pairs
        if a != b
    }
    df = make_df(spark, SAMPLES, positions)
    assert_same_rows(proximity.find_close_robots(df, df, shard_rows=8), expected)


def test_deduplicating_positions_preserves_nearest_neighbours(spark):
    samples = make_df(spark, SAMPLES, make_random_samples(3))
    actual = neighbours.find_nearest_neighbours(samples, shard_rows=8)
    assert_same_rows(actual, neighbours.find_nearest_neighbours(samples))


def test_nearest_neighbours_with_many_robots_at_same_position(spark):
    count = 30_000
    df = make_df(spark, SAMPLES, [(robot, 1, 0.0, 0.0) for robot in range(count)])
    expected = [(robot, 1, count - 1, 0 if robot else 1, 0.0) for robot in range(count)]
    assert_same_rows(neighbours.find_nearest_neighbours(df), expected)


def test_finds_long_convoys_with_changing_membership(spark):
    rng, samples = random.Random(4), []
    for robot in range(9):
        cluster = 0
        for tick in range(BLOCK_TICKS - 200, BLOCK_TICKS + 200):
            if robot > 2 and rng.random() < 0.02:
                cluster = rng.choice([0, 0, 1, 1, None])
            if cluster is not None:
                samples.append((robot * 4, tick, 10.0 * cluster, robot / 10))
    expected = brute_force.convoys(samples)
    assert ("0,4,8", BLOCK_TICKS - 200, BLOCK_TICKS + 199, 3) in expected
    assert_same_rows(find_convoys(make_df(spark, SAMPLES, samples)), expected)


def test_message_spreads_one_hop_per_tick_along_stationary_chain(spark):
    samples = [
        (robot, tick, robot * 0.9, 0.0) for robot in range(150) for tick in range(120)
    ]
    tables = make_df(spark, SAMPLES, samples), make_df(spark, ROBOTS, [(0, "S")])
    reached = spread.message_spread(*tables, "S")
    assert_same_rows(
        reached, [(robot, robot - 1, robot - 1, robot) for robot in range(1, 121)]
    )


def test_message_spread_matches_brute_force_when_encounters_are_batched(spark):
    rng = random.Random(5)
    samples = [
        (robot, 3 * period + tick, *position)
        for robot in range(60)
        for period in range(12)
        for position in [(rng.uniform(0, 16), rng.uniform(0, 16))]
        for tick in range(3)
    ]
    tables = make_df(spark, SAMPLES, samples), make_df(spark, ROBOTS, [(30, "S")])
    expected = brute_force.message_spread(samples, 30)
    assert max(hops for *_, hops in expected) > 4
    assert_same_rows(spread.message_spread(*tables, "S", era_encounters=25), expected)


def test_rank_converges_on_star_graph_where_power_iteration_oscillates(spark):
    samples = [(robot, leaf, 0.0, 0.0) for leaf in range(1, 200) for robot in (0, leaf)]
    ranks = compute_contact_rank(make_df(spark, SAMPLES, samples))
    assert_same_rows(ranks, brute_force.contact_rank(samples), tolerance=5e-4)


@pytest.mark.parametrize("process_noise", [0.01, 1e-5])
def test_blockwise_kalman_filter_matches_sequential_filter(spark, process_noise):
    rng = random.Random(6)
    samples = [
        (spacing, tick, tick / 9 + rng.gauss(0, 0.1), 1e6 * (rng.random() < 0.002))
        for spacing in (1, 3, 10)
        for tick in range(-500, 3 * BLOCK_TICKS, spacing)
    ]
    expected = [
        (robot, *state)
        for robot, track in brute_force.group_tracks(samples).items()
        for state in brute_force.kalman_states(track, process_noise)
    ]
    states = filter_tracks(
        make_df(spark, SAMPLES, samples), KalmanModel(process_noise=process_noise)
    )
    assert_same_rows(states, expected, tolerance=1e-8)


@pytest.mark.parametrize(
    "position",
    [
        lambda tick: (0.45 * math.sin(tick * tick * math.pi / 5999), 0.0),
        lambda tick: (
            min(max(tick - 2000, 0), 30) / 2,
            min(max(tick - 4500, 0), 10) / 2,
        ),
        lambda tick: (20 * math.sin(tick / 17), 20 * math.cos(tick / 23)),
    ],
    ids=["parked with jitter", "two short moves", "always turning"],
)
def test_simplifying_runs_over_task_limit_retains_few_extra_points(spark, position):
    samples = [(1, tick, *position(tick)) for tick in range(6000)]
    simplified = collect_rows(
        simplify.simplify_tracks(make_df(spark, SAMPLES, samples), max_task_ticks=500)
    )
    assert len(simplified) <= 1.1 * brute_force.check_reconstruction(
        samples, simplified
    )


def test_hulls_are_merged_across_batches_and_time_ranges(many_partitions):
    ticks = [step * 50_000 for step in range(-200, 200)]
    shapes = {
        1: [(1e6 + math.cos(n), math.sin(n)) for n in range(400)],
        2: [(2.0, n % 7) for n in range(400)],
        3: [(n % 5 * 3, n % 5 * 4) for n in range(400)],
        4: [(n % 3, n // 3 % 3) for n in range(400)],
        5: [(1.5, 1.5)] * 400,
    }
    samples = [
        (robot, tick, *pos)
        for robot in shapes
        for tick, pos in zip(ticks, shapes[robot])
    ]
    circle = brute_force.hull_measures([(x - 1e6, y) for x, y in shapes[1]])
    expected = [
        (1, *circle),
        (2, 0, 12, 0),
        (3, 0, 40, 192),
        (4, 4, 8, 4),
        (5, 0, 0, 0),
    ]
    assert_same_rows(
        hulls.track_hulls(make_df(many_partitions, SAMPLES, samples)), expected
    )


def test_identical_routes_are_paired_with_each_other_and_with_similar_routes(spark):
    shifts = [0] * 6 + [2] * 4 + [100]
    samples = [
        (r, n, 2.0 * (n + dx), -1.0)
        for r, dx in enumerate(shifts)
        for n in range(-9, 9)
    ]
    actual = routes.similar_routes(make_df(spark, SAMPLES, samples))
    assert actual.count() == 45
    assert_same_rows(actual, brute_force.find_similar_routes(samples))


def test_simplifying_zigzag_before_long_stop_matches_top_down_point_count(spark):
    xs = [
        (-1) ** tick * (3 - 0.05 * tick) / 2 if tick < 40 else 0.0
        for tick in range(300_000)
    ]
    samples = [(1, tick, x, 0.0) for tick, x in enumerate(xs)]
    simplified = collect_rows(
        simplify.simplify_tracks(spool(make_df(spark, SAMPLES, samples)))
    )
    assert (
        len(simplified) == brute_force.check_reconstruction(samples, simplified) == 42
    )


def test_blockwise_kalman_filter_matches_sequential_filter_after_extreme_outlier(spark):
    ticks = range(0, BLOCK_TICKS + 1500, 10)
    track = [(tick, 1e100 * (tick == 2900), 0.0) for tick in ticks]
    states = filter_tracks(make_df(spark, SAMPLES, [(1, *sample) for sample in track]))
    assert_same_rows(
        states, [(1, *state) for state in brute_force.kalman_states(track)], 1e-7
    )


def test_circular_track_hull_is_measured_in_bounded_arcs(spark, monkeypatch):
    original_measure = hulls._measure

    def bounded_measure(points):
        if points.groupby(["robot_id", "side", "arc"]).size().max() > 300:
            raise MemoryError
        return original_measure(points)

    monkeypatch.setattr(hulls, "_measure", bounded_measure)
    shapes = {1: [(9 * math.cos(n), 4 * math.sin(n)) for n in range(2000)]}
    shapes[2] = [(n % 2 * 3, n % 5) for n in range(2000)]
    samples = [
        (robot, n << 19, *pos)
        for robot in shapes
        for n, pos in enumerate(shapes[robot])
    ]
    actual = hulls.track_hulls(make_df(spark, SAMPLES, samples), max_arc_points=300)
    assert_same_rows(
        actual, [(robot, *brute_force.hull_measures(shapes[robot])) for robot in shapes]
    )


def test_overlapping_boxes_of_any_size_are_paired_exactly_once(spark):
    rng, boxes = random.Random(10), []
    for box_id in range(300):
        x, y, tick = (rng.randint(-30, 30) for _ in range(3))
        width, height = (rng.choice([0, 1, 3, 3, 8, 50, 1e9, math.inf]) for _ in "xy")
        boxes.append(
            (box_id, box_id % 50, x, x + width, y, y + height, tick, tick + 10)
        )
    bounds = "x_min double, x_max double, y_min double, y_max double, t_min bigint, t_max bigint"
    boxes_df = make_df(spark, f"box_id bigint, robot_id bigint, {bounds}", boxes)
    expected = [
        (a[0], b[0])
        for a, b in combinations(sorted(boxes, key=lambda box: box[1]), 2)
        if a[1] != b[1]
        and all(max(a[n], b[n]) <= min(a[n + 1], b[n + 1]) for n in (2, 4, 6))
    ]
    actual = find_overlapping_boxes(boxes_df, cell_cm=4.0, slot_bits=4, shard_rows=16)
    assert_same_rows(actual.select("a.box_id", "b.box_id").toDF("a", "b"), expected)


def test_null_key_violates_only_required_columns_constraint(spark):
    samples = [(None, None, 1, 0.0, 0.0)] * 3 + [(1, 9, 1, math.nan, 0.0)] * 2
    audit = audit_constraints(
        make_df(spark, TRAJECTORIES, samples),
        make_df(spark, ROBOTS, [(robot, None) for robot in range(3)]),
        make_df(spark, TARGET_INTERVALS, [(None, 1, 2, None)] * 2),
    )
    assert {row for row in collect_rows(audit) if row[2]} == {
        ("robots", "required columns", 3),
        ("target_intervals", "required columns", 2),
        ("trajectories", "required columns", 3),
        ("trajectories", "finite coordinates", 2),
        ("trajectories", "registered robot", 2),
        ("trajectories", "unique trajectory_id", 1),
        ("trajectories", "unique robot_id, timestamp", 1),
    }
