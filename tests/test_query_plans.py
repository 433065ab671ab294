"""Tests for physical plan properties that matter at scale but do not show up in query results."""

import re

import pytest

from wakeline.queries import fleet, intervals, pairs, tracks


@pytest.fixture
def plan_of(spark, short_intervals, capsys):
    def explain(query):
        query(spark, short_intervals).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        pairs.close_regions,
        pairs.watched_pair_regions,
        intervals.interval_speeds,
        tracks.track_segments,
        tracks.slow_spells,
        tracks.sql_with_parameters,
        fleet.all_pairs_close_regions,
        fleet.contacts_per_interval,
    ],
)
def test_plan_uses_equi_joins_and_block_partitioned_windows(plan_of, query):
    plan = plan_of(query)
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    window_specs = re.findall(r"windowspecdefinition\(([^(]*)", plan)
    assert window_specs and all("block" in spec for spec in window_specs)


def test_robot_and_time_filters_are_pushed_down_to_parquet_scan(plan_of):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(tracks.time_slice))
    assert "EqualTo(robot_id,7)" in pushed_filters
    assert "LessThanOrEqual(timestamp,4200)" in pushed_filters


def test_interval_filters_are_pushed_down_below_window(plan_of):
    pushed_filters = "".join(
        re.findall("PushedFilters: .*", plan_of(intervals.interval_speeds))
    )
    assert (
        "And(GreaterThanOrEqual(timestamp,4090),LessThanOrEqual(timestamp,4100))"
        in pushed_filters
    )


def test_single_axis_query_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<robot_id:bigint,x_coord:double>" in plan_of(
        tracks.x_extent
    )


@pytest.mark.parametrize("query", [tracks.rolling_speed, tracks.fill_short_gaps])
def test_fixed_lookback_uses_single_shuffle(plan_of, query):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(query))) == 1


def test_proximity_join_reuses_exchange_for_both_sides(spark, awkward, capsys):
    regions_df = fleet.all_pairs_close_regions(spark, awkward)
    regions_df.collect()
    regions_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_slowest_robots_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(intervals.slowest_robots_per_interval)
    )
