"""Tests that queries with no SQL equivalent match brute force or stay within their error bounds."""

import math
from itertools import pairwise

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import read_samples, read_table_rows
from tests.support.frames import assert_same_rows, collect_rows
from wakeline.queries import fleet, intervals, learning, pairs, tracks


def ids_by_name(data_dir):
    return {name: robot_id for robot_id, name in read_table_rows(data_dir, "robots")}


def assert_quantile(values, estimate, probability, slack):
    values = np.array(values)
    assert (values <= estimate + 1e-9).mean() >= probability - slack
    assert (values < estimate - 1e-9).mean() <= probability + slack


def test_convoys(spark, data_dir):
    assert_same_rows(
        fleet.convoys(spark, data_dir), brute_force.convoys(read_samples(data_dir))
    )


def test_message_spread(spark, data_dir):
    source = ids_by_name(data_dir).get("Vexmoor")
    expected = brute_force.message_spread(read_samples(data_dir), source)
    assert_same_rows(fleet.message_spread(spark, data_dir), expected)


def test_contact_rank(spark, data_dir):
    actual = sorted(collect_rows(fleet.contact_rank(spark, data_dir)))
    expected = brute_force.contact_rank(read_samples(data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-3
    )


def test_pair_path_similarity(spark, data_dir):
    ids = ids_by_name(data_dir)
    by_robot = brute_force.group_tracks(read_samples(data_dir))
    expected = []
    for pair_id, name_a, name_b, _ in read_table_rows(data_dir, "watch_pairs"):
        if name_a != name_b and name_a in ids and name_b in ids:
            a, b = (
                brute_force.minutes(by_robot[ids[name]]) for name in (name_a, name_b)
            )
            for start in a.keys() & b.keys():
                paths = [[row[1:] for row in by_minute[start]] for by_minute in (a, b)]
                distance = brute_force.dtw_distance(*paths)
                expected.append((pair_id, start, *map(len, paths), distance))
    assert_same_rows(pairs.pair_path_similarity(spark, data_dir), expected)


def test_track_hulls(spark, data_dir):
    expected = [
        (robot, *brute_force.hull_measures([row[1:] for row in track]))
        for robot, track in brute_force.group_tracks(read_samples(data_dir)).items()
    ]
    assert_same_rows(tracks.track_hulls(spark, data_dir), expected)


def test_filter_track_noise(spark, data_dir):
    expected = [
        (robot, *state)
        for robot, track in brute_force.group_tracks(read_samples(data_dir)).items()
        for state in brute_force.kalman_states(track)
    ]
    assert_same_rows(learning.filter_track_noise(spark, data_dir), expected)


def test_simplify_tracks(spark, data_dir):
    samples = read_samples(data_dir)
    simplified = collect_rows(tracks.simplify_tracks(spark, data_dir))
    reference_count = brute_force.check_reconstruction(samples, simplified)
    assert len(simplified) <= 1.01 * reference_count


def test_similar_routes(spark, data_dir):
    actual = collect_rows(fleet.approx_similar_routes(spark, data_dir))
    expected = set(brute_force.find_similar_routes(read_samples(data_dir)))
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_speed_quantiles(spark, data_dir):
    steps = [
        (a[0], b[0], math.dist(a[1:], b[1:]) / (b[0] - a[0]))
        for track in brute_force.group_tracks(read_samples(data_dir)).values()
        for a, b in pairwise(track)
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_rows(intervals.approx_speed_quantiles(spark, data_dir))
    }
    for interval_id, start, end, _ in read_table_rows(data_dir, "target_intervals"):
        if speeds := [
            speed
            for step_start, step_end, speed in steps
            if start <= step_start and step_end <= end
        ]:
            count, *estimates = actual.pop(interval_id)
            assert count == len(speeds)
            for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
                assert_quantile(speeds, estimate, probability, slack=0.002)
    assert not actual


def test_core_extents(spark, data_dir):
    by_robot = brute_force.group_tracks(read_samples(data_dir))
    actual = {
        row[0]: row[1:]
        for row in collect_rows(tracks.approx_core_extents(spark, data_dir))
    }
    for name, robot_id in ids_by_name(data_dir).items():
        if track := by_robot[robot_id]:
            (_, xs, ys), (count, *estimates) = zip(*track), actual.pop(name)
            assert count == len(track)
            for values, estimate, probability in zip(
                (xs, xs, ys, ys), estimates, (0.01, 0.99) * 2
            ):
                assert estimate in values
                assert_quantile(values, estimate, probability, slack=0.001)
    assert not actual


def test_area_covered(spark, data_dir):
    samples = read_samples(data_dir)
    actual = {
        row[0]: row[1:]
        for row in collect_rows(intervals.approx_area_covered(spark, data_dir))
    }
    for interval_id, start, end, _ in read_table_rows(data_dir, "target_intervals"):
        interval_samples = [row for row in samples if start <= row[1] <= end]
        cells = {(math.floor(x), math.floor(y)) for _, _, x, y in interval_samples}
        count, *estimates = actual.pop(interval_id)
        assert count == len(interval_samples)
        assert estimates == pytest.approx(
            [len(cells), len({row[0] for row in interval_samples})], rel=0.04
        )
    assert not actual


def test_motion_anomalies(spark, data_dir):
    feature_rows = brute_force.minute_features(read_samples(data_dir))
    expected = []
    if feature_rows:
        features = np.array([row[2:] for row in feature_rows])
        centred = features - features.mean(axis=0)
        precision = np.linalg.inv(np.cov(features.T, bias=True))
        scores = np.sqrt((centred @ precision * centred).sum(axis=1)).tolist()
        expected = [
            (*row, score, score > 4) for row, score in zip(feature_rows, scores)
        ]
    assert_same_rows(
        learning.motion_anomalies(spark, data_dir), expected, tolerance=1e-7
    )
