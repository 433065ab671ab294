"""Test ML models for held-out accuracy, detection of injected patterns, and degenerate input."""

import math
import random
from statistics import median

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import read_samples, read_table_rows
from tests.support.frames import SAMPLES, assert_same_rows, make_df, collect_rows
from wakeline.functions.ticks import BLOCK_TICKS
from wakeline.models import (
    anomalies,
    change_points,
    events,
    forecast,
    manoeuvres,
    modes,
)
from wakeline.queries import learning
from wakeline.sources.store import Store
from wakeline.sources.tables import TARGET_INTERVALS, TRAJECTORIES


def read_output_rows(spark, output, name):
    store = Store(spark, output)
    return collect_rows(store.read(store.tables[name]))


def make_trajectory(robot, steps, start=0, origin=0j, heading=0.0):
    """Build samples from complex-valued steps, rotated by `heading` and translated to `origin`."""
    positions = origin + np.cumsum([0, *steps]) * np.exp(1j * heading)
    return [
        (robot, start + n, pos.real, pos.imag)
        for n, pos in enumerate(positions.tolist())
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.classify_intervals,
        learning.next_position_forecast,
        learning.motion_modes,
        learning.behaviour_change_points,
        learning.recurring_manoeuvres,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward, empty, query):
    assert collect_rows(query(spark, awkward))
    assert not collect_rows(query(spark, empty))


def test_event_classifier_is_accurate_on_held_out_intervals(spark, recorded, tmp_path):
    labels = {row[0]: row[3] for row in read_table_rows(recorded, "target_intervals")}
    rows = collect_rows(
        learning.classify_intervals(spark, recorded, output=str(tmp_path))
    )
    hits = [
        labels[interval] == pred for interval, _, split, pred in rows if split == "test"
    ]

    assert len(hits) > 100 and np.mean(hits) > 0.7
    assert_same_rows(
        read_output_rows(spark, tmp_path, "event_accuracy"),
        [(len(hits), np.mean(hits))],
    )
    suggested = [
        row[0] for row in read_output_rows(spark, tmp_path, "event_suggestions")
    ]
    assert sorted(suggested) == sorted({row[0] for row in rows if not labels[row[0]]})


def test_held_out_labels_do_not_leak_into_training(spark, recorded):
    relabelled = [
        (n, start, end, "secret" if label and n % 4 == 0 else label)
        for n, start, end, label in read_table_rows(recorded, "target_intervals")
    ]
    samples = Store(spark, recorded).read(TRAJECTORIES)
    result = events.classify_events(
        samples, make_df(spark, TARGET_INTERVALS, relabelled)
    )
    assert_same_rows(result.predictions, learning.classify_intervals(spark, recorded))


@pytest.mark.parametrize(("label", "role"), [(None, "unlabelled"), (" only ", "train")])
def test_event_classifier_handles_zero_or_one_training_label(spark, label, role):
    samples = make_df(
        spark, SAMPLES, make_trajectory(1, [1] * 9) + make_trajectory(2, [1] * 8)
    )
    intervals = make_df(
        spark, TARGET_INTERVALS, [(1, 0, 9, label), (4, 0, 9, "held out")]
    )
    predictions = events.classify_events(samples, intervals).predictions
    assert_same_rows(predictions, [(1, 1, role, label), (4, 1, "test", label)])


def test_forecast_beats_stationary_baseline_on_held_out_minutes(
    spark, recorded, tmp_path
):
    positions = {(robot, tick): (x, y) for robot, tick, x, y in read_samples(recorded)}
    held_out = [
        (robot, tick, *positions[robot, tick + 5])
        for robot, tick in positions
        if tick // 60 % 5 == 0
        and all((robot, tick + step) in positions for step in (-2, -1, 5))
    ]
    rows = collect_rows(
        learning.next_position_forecast(spark, recorded, output=str(tmp_path))
    )
    assert_same_rows([row[:4] for row in rows], held_out)

    error = median(math.dist(row[2:4], row[4:]) for row in rows)
    baseline_error = median(math.dist(row[2:4], positions[row[:2]]) for row in rows)
    assert error < 0.5 * baseline_error
    reported = read_output_rows(spark, tmp_path, "forecast_errors")
    assert_same_rows(reported, [(len(rows), error, baseline_error)], tolerance=0.01)


def test_forecast_excludes_held_out_minutes_from_training(spark):
    training = make_trajectory(1, [0.5] * 50, start=60)
    zigzag = make_trajectory(2, [1, -1] * 20, start=-300)
    result = forecast.forecast_positions(make_df(spark, SAMPLES, training + zigzag))
    assert sum(result.weights) == pytest.approx(5)


def test_mode_inertia_is_close_to_best_of_many_kmeans_runs(spark, recorded, tmp_path):
    rows = collect_rows(learning.motion_modes(spark, recorded, output=str(tmp_path)))
    expected = [row[:4] for row in brute_force.minute_features(read_samples(recorded))]
    assert_same_rows([row[:4] for row in rows], expected)

    values = np.array([row[2:4] for row in rows])
    mode_ids = np.array([row[4] for row in rows])
    points = (values - values.mean(axis=0)) / values.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )

    def run_kmeans(seed):
        centres = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            labels = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
            centres = np.array([points[labels == n].mean(axis=0) for n in set(labels)])
        return labels

    assert compute_inertia(mode_ids) <= 1.02 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(50)
    )
    centres = [
        (n, *values[mode_ids == n].mean(axis=0), (mode_ids == n).sum())
        for n in range(4)
    ]
    assert_same_rows(read_output_rows(spark, tmp_path, "mode_centres"), centres)
    assert centres == sorted(centres, key=lambda centre: centre[1])


@pytest.mark.parametrize(
    ("speeds", "expected"),
    [
        ([1, 1], [0, 0]),
        ([2, 1, 1], [1, 0, 0]),
        ([1, 1 + 2**-20, 1 + 2**-19, 900], [0, 1, 2, 3]),
    ],
)
def test_mode_count_is_reduced_only_with_too_few_distinct_feature_vectors(
    spark, speeds, expected
):
    samples = [
        row
        for robot, speed in enumerate(speeds)
        for row in make_trajectory(robot, [speed] * 40)
    ]
    minutes = modes.cluster_motion_modes(make_df(spark, SAMPLES, samples)).minutes
    assert [row[-1] for row in sorted(collect_rows(minutes))] == expected


def test_clustering_collects_only_centres_to_driver(spark, monkeypatch):
    arcs = [
        [(1 + n % 20) * np.exp(0.01j * (n // 20) * t) for t in range(40)]
        for n in range(400)
    ]
    samples = make_df(
        spark,
        SAMPLES,
        [row for n, arc in enumerate(arcs) for row in make_trajectory(n, arc)],
    )
    original_collect = type(samples).collect
    row_counts = []

    def spy_collect(df):
        collected = original_collect(df)
        row_counts.append(len(collected))
        return collected

    monkeypatch.setattr(type(samples), "collect", spy_collect)
    assert modes.cluster_motion_modes(samples, count=4).centres.count() == 4
    assert max(row_counts) <= modes.NUM_INITIALISATIONS * 4


def test_anomaly_scores_are_null_for_collinear_features(spark):
    arcs = [
        make_trajectory(n, [n * np.exp(0.003j * n * n * t) for t in range(40)])
        for n in range(1, 7)
    ]
    scored = anomalies.detect_motion_anomalies(make_df(spark, SAMPLES, sum(arcs, [])))
    assert collect_rows(scored.select("score", "is_anomaly")) == [(None, None)] * 6


def test_injected_speed_changes_are_detected_despite_outliers(spark):
    start = BLOCK_TICKS - 100
    speeds = [0.5] * 99 + [0.0] * 60 + [1.5] * 80
    samples = [
        row
        for robot in range(5)
        for row in make_trajectory(robot, speeds, start, heading=robot)
    ]
    samples[40] = (*samples[40][:2], 500.0, 500.0)
    samples += make_trajectory(9, [1.5] * 30, start=10**6)
    proposed = sorted(
        change_points.propose_intervals(make_df(spark, SAMPLES, samples)).collect()
    )

    assert [(row.start_time, row.end_time, row.is_slower) for row in proposed] == [
        (start + 1, BLOCK_TICKS - 1, "No"),
        (BLOCK_TICKS, BLOCK_TICKS + 59, "Yes"),
        (BLOCK_TICKS + 60, BLOCK_TICKS + 139, "No"),
        (10**6 + 1, 10**6 + 30, "No"),
    ]
    assert [row.pace_ratio for row in proposed] == pytest.approx(
        [None, 1 / 11, 31, None]
    )


def test_change_points_fall_between_differently_labelled_intervals(spark, test_data):
    recorded = str(test_data / "sf0.1")
    labels = {"halt", "creep", "cruise", "sprint"}
    intervals = sorted(
        {
            row[1:]
            for row in read_table_rows(recorded, "target_intervals")
            if row[3] in labels
        }
    )
    boundaries = [
        (a[1], b[0])
        for a, b in zip(intervals, intervals[1:])
        if a[2] != b[2] and a[0] < a[1] <= b[0] < min(a[1] + 20, 4000)
    ]
    changes = (
        learning.behaviour_change_points(spark, recorded)
        .dropna(subset="agreement")
        .collect()
    )
    detected = [row.start_time for row in changes]
    hits = [
        any(low - 3 <= tick <= high + 3 for tick in detected)
        for low, high in boundaries
    ]
    assert len(hits) > 10 and np.mean(hits) > 0.8
    assert sum(tick < 4000 for tick in detected) < 4 * len(hits)
    assert min(row.peak_robots for row in changes) >= 3


def test_manoeuvre_detection_is_translation_and_rotation_invariant(spark):
    rng = random.Random(8)
    swerve = [1] * 21 + [1j] * 3 + [1] * 3 + [-1j] * 3 + [1] * 21
    samples = [
        row
        for robot in range(4)
        for row in make_trajectory(
            robot,
            swerve,
            BLOCK_TICKS - 10 * robot,
            rng.uniform(-99, 99),
            rng.uniform(0, 6),
        )
    ]
    samples += make_trajectory(9, [np.exp(0.3j * n) for n in range(60)])
    patterns = manoeuvres.find_recurring_manoeuvres(
        make_df(spark, SAMPLES, samples)
    ).collect()

    (pattern,) = patterns
    assert pattern.turns == "hard left, hard right, hard right, hard left"
    assert pattern.robot_count == 4 and pattern.is_significant
    assert (pattern.pace, pattern.occurrences, pattern.avg_speed) == (
        "steady",
        4,
        pytest.approx(1),
    )
    assert (pattern.example_robot_id, pattern.example_start_time) == (
        3,
        BLOCK_TICKS - 30 + 18,
    )


def test_injected_manoeuvre_ranks_first_and_random_walks_are_not_significant(spark):
    rng = np.random.default_rng(11)
    swerve = [1] * 21 + [1j] * 3 + [1] * 3 + [-1j] * 3 + [1] * 21
    walks = [np.exp(1j * np.cumsum(rng.normal(0, 0.35, 600))) for _ in range(60)]
    samples = [
        row
        for robot, steps in enumerate(walks + [swerve] * 20)
        for row in make_trajectory(robot, steps)
    ]
    first, *others = manoeuvres.find_recurring_manoeuvres(
        make_df(spark, SAMPLES, samples)
    ).collect()
    assert (
        first.turns == "hard left, hard right, hard right, hard left"
        and first.is_significant
    )
    assert len(others) > 20 and not any(row.is_significant for row in others)


def test_only_fleet_level_change_points_are_detected_across_all_ticks(spark):
    rng = np.random.default_rng(12)

    def make_speeds(changes, length):
        return np.array([0.4, 1.2])[
            np.searchsorted(changes, np.arange(1, length), "right") % 2
        ]

    def add_noise(speeds):
        return speeds * rng.normal(1, 0.02, len(speeds))

    fleet_changes = np.arange(100, 3000, 100) + rng.integers(-30, 30, 29)
    samples = []
    for robot in range(20):
        robot_changes = np.sort(rng.choice(3000, 40, replace=False))
        samples += make_trajectory(
            robot,
            add_noise(
                make_speeds(fleet_changes if robot < 12 else robot_changes, 3000)
            ),
        )
    for robot, start in [(20, 5000), (21, 9000), (22, 9000)]:
        samples += make_trajectory(
            robot, add_noise(make_speeds(np.arange(50, 2000, 50), 2000)), start
        )
    proposed = change_points.propose_intervals(
        make_df(spark, SAMPLES, samples)
    ).collect()

    detected = {row.start_time for row in proposed if row.agreement is not None}
    true_positives = len(detected & set(fleet_changes.tolist()))
    assert true_positives >= 0.95 * len(detected) and true_positives >= 0.95 * len(
        fleet_changes
    )
    assert max(detected) < 3000
