"""Test the predefined corpus queries against reference SQL, along with their shared helpers."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import min_reachable_ids
from tests.support.frames import assert_same_rows, make_df, run_duckdb_sql
from wakeline.llm import queries
from wakeline.llm.graphs import component_roots
from wakeline.llm.plain_sql import STATEMENTS
from wakeline.llm.tiles import map_tiles


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, recorded, name):
    actual = getattr(queries, name)(spark, recorded).toArrow()
    expected = run_duckdb_sql(recorded, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_component_root_is_min_node_id_for_path_and_star_graphs(any_scale):
    chain = random.Random(7).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(leaf, 299) for leaf in range(100, 300)]]
    roots_df = component_roots(make_df(any_scale, "node bigint, parent bigint", edges))
    min_ids = min_reachable_ids(range(300), edges)
    assert_same_rows(
        roots_df, [(node, root) for node, root in enumerate(min_ids) if node != root]
    )


def test_map_tiles_pairs_each_host_with_every_other_row_in_bucket_once(many_partitions):
    def generate_pairs(tile):
        left_idx, right_idx = np.triu_indices(len(tile.rows), 1)
        mask = (left_idx < tile.hosts) & (right_idx >= tile.partners_from)
        return np.sort(
            [tile["node"][left_idx[mask]], tile["node"][right_idx[mask]]], axis=0
        )

    input_df = many_partitions.range(400).selectExpr(
        "id AS node",
        "id % 2 AS bucket",
        "id < 150 AS is_host",
        "3 AS host_shards",
        "2 AS guest_shards",
    )
    expected = [
        (a, b) for a, b in combinations(range(400), 2) if a < 150 and a % 2 == b % 2
    ]
    assert_same_rows(
        map_tiles(input_df, ["bucket"], generate_pairs, "a long, b long"), expected
    )
