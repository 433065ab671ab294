"""Tests for the core analyses on small tracks with hand-computed expected results."""

import pytest

from tests.support.frames import SAMPLES, make_df, collect_rows
from wakeline.operators import constraints, extents, pair, register, speeds
from wakeline.sources.tables import ROBOTS, TARGET_INTERVALS, TRAJECTORIES

NAMES = {1: "Ada", 2: "Bolt", 3: "Crawler", 4: "Dozer", 5: "Echo"}
TRACKS = {
    1: {
        1: (0, 0),
        2: (0.5, 0),
        **dict.fromkeys([3, 4], (3.5, 4)),
        5: (3.5, 4.5),
        7: (3.5, 5.5),
        8: (-0.5, 2.5),
    },
    2: {
        **dict.fromkeys([1, 2], (0.75, 0.75)),
        3: (4.5, 3.5625),
        **dict.fromkeys([4, 5], (4.25, 3.5625)),
        **dict.fromkeys([6, 7, 8], (4.25, 5)),
    },
    3: {1: (10, 10), 6: (11, 10)},
    4: {1: (-2, -2), 2: (-2, -2)},
    9: {1: (0, 0), 2: (1, 0)},
}
INTERVALS = [(1, 1, 8, "all"), (2, 3, 5, "inner"), (3, 2, 2, "point"), (4, 7, 3, None)]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (robot, tick, *position)
        for robot, track in TRACKS.items()
        for tick, position in track.items()
    ]
    return make_df(spark, SAMPLES, rows), make_df(spark, ROBOTS, NAMES.items())


def test_extents_exclude_orphans_and_robots_without_samples(tables):
    assert collect_rows(extents.compute_extents(*tables)) == [
        ("Ada", 3.5, -0.5, 5.5, 0),
        ("Bolt", 4.5, 0.75, 5, 0.75),
        ("Crawler", 11, 10, 10, 10),
        ("Dozer", -2, -2, -2, -2),
    ]
    assert collect_rows(register.find_orphan_tracks(*tables)) == [(9, 2, 1, 2)]


def test_close_regions_use_strict_per_axis_threshold_and_split_on_gaps(tables):
    close_df = pair.find_close_samples(*tables, "Ada", "Bolt")
    assert collect_rows(pair.close_regions(close_df)) == [
        (1, 2, 0, 0.5, 0, 0),
        (4, 5, 3.5, 3.5, 4, 4.5),
        (7, 7, 3.5, 3.5, 5.5, 5.5),
    ]
    assert collect_rows(pair.close_duration(close_df)) == [(5,)]


def test_swapping_pair_preserves_time_ranges_and_changes_bounding_box(tables):
    regions = collect_rows(
        pair.close_regions(pair.find_close_samples(*tables, "Bolt", "Ada"))
    )
    assert [row[:2] for row in regions] == [(1, 2), (4, 5), (7, 7)]
    assert regions[0][2:] == (0.75, 0.75, 0.75, 0.75)


@pytest.mark.parametrize(
    "names", [("Ada", "Ada"), ("ada", "Bolt"), ("Ada", "Echo"), ("Ada", "?")]
)
def test_unmatched_pair_has_no_regions_and_zero_duration(tables, names):
    close_df = pair.find_close_samples(*tables, *names)
    assert collect_rows(pair.close_regions(close_df)) == []
    assert collect_rows(pair.close_duration(close_df)) == [(0,)]


def test_speed_report(spark, tables):
    speeds_df = speeds.interval_speeds(
        *tables, make_df(spark, TARGET_INTERVALS, INTERVALS)
    )
    report = collect_rows(speeds.speed_report(speeds_df))
    assert len(report) == len(INTERVALS) * len(NAMES)
    assert [row for row in report if row[3:] != ("N/A (no movement/data)", "N/A")] == [
        ("1", "all", "Ada", "1.7143", "No"),
        ("1", "all", "Bolt", "0.9107", "No"),
        ("1", "all", "Crawler", "0.2000", "No"),
        ("1", "all", "Dozer", "0.0000", "Yes"),
        ("2", "inner", "Ada", "0.2500", "No"),
        ("2", "inner", "Bolt", "0.1250", "Yes"),
    ]


@pytest.mark.parametrize(
    ("robot", "start", "end", "ticks"),
    [
        ("Ada", 4, 7, [4, 5, 7]),
        (1, 4, 7, [4, 5, 7]),
        (9, 0, 1, [1]),
        ("Ada", 7, 4, []),
        ("?", 0, 9, []),
    ],
)
def test_time_slice(tables, robot, start, end, ticks):
    assert [
        row[1] for row in collect_rows(register.time_slice(*tables, robot, start, end))
    ] == ticks


def test_audit_counts_violations_per_constraint(spark):
    samples = [
        (1, 1, 1, 0, 0),
        (1, 1, 1, None, 0),
        (2, 1, 1, 0, float("nan")),
        (3, 8, 1, 0, 0),
    ]
    audit_df = constraints.audit_constraints(
        make_df(spark, TRAJECTORIES, samples),
        make_df(spark, ROBOTS, [(1, "Ada"), (2, "Ada")]),
        make_df(spark, TARGET_INTERVALS, [(1, 5, None, None)]),
    )
    assert sorted(collect_rows(audit_df.filter("violations > 0"))) == [
        ("robots", "unique name", 1),
        ("target_intervals", "required columns", 1),
        ("trajectories", "finite coordinates", 1),
        ("trajectories", "registered robot", 1),
        ("trajectories", "required columns", 1),
        ("trajectories", "unique robot_id, timestamp", 2),
        ("trajectories", "unique trajectory_id", 1),
    ]
