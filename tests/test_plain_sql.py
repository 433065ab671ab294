"""Test that every query expressible in plain SQL matches its reference SQL result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.frames import assert_same_rows, collect_rows, run_duckdb_sql
from wakeline.plans import joins
from wakeline.queries.catalog import get_all_queries
from wakeline.queries.plain_sql import load_sql_statements

QUERIES = get_all_queries()
STATEMENTS = load_sql_statements()

# Queries that guarantee a sort order, mapped to the number of leading columns used to verify it.
SORTED = {
    "close_regions": 1,
    "extent_report": 1,
    "files_to_close_regions": 1,
    "files_to_extents": 1,
    "interval_speeds": 3,
    "time_slice": 2,
    "x_extent": 1,
    "y_extent": 1,
}


@pytest.fixture(scope="module")
def answers(request, spark):
    """Yield a future per selected case, run concurrently as planning leaves most cores idle."""

    def run_query(name, folder):
        return QUERIES[name](spark.newSession(), folder).toArrow()

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_plain_sql(answers, data_dir, name):
    actual = answers[name, data_dir].result()
    expected = run_duckdb_sql(data_dir, STATEMENTS[name])

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    if name in SORTED:
        sort_cols = range(SORTED[name])
        assert collect_rows(actual.select(sort_cols)) == collect_rows(
            expected.select(sort_cols)
        )


@pytest.mark.parametrize(
    "name", ["load_trajectories", "append_positions", "follower_lag", "region_visitors"]
)
def test_query_matches_sql_without_broadcast_joins(
    many_partitions, awkward, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    expected = run_duckdb_sql(awkward, STATEMENTS[name])
    assert_same_rows(QUERIES[name](many_partitions, awkward), expected)


@pytest.mark.parametrize(
    "name", ["interval_speeds", "event_type_speeds", "contacts_per_interval"]
)
def test_query_matches_sql_when_samples_outside_intervals_are_pruned(
    spark, short_intervals, name
):
    expected = run_duckdb_sql(short_intervals, STATEMENTS[name])
    assert_same_rows(QUERIES[name](spark, short_intervals), expected)


def test_checkpoint_can_be_joined_to_its_input_without_adaptive_execution(
    spark, awkward
):
    session = spark.newSession()
    name = "watched_pair_durations"
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        QUERIES[name](session, awkward), run_duckdb_sql(awkward, STATEMENTS[name])
    )
