"""Test the pigeonhole similarity join's edges and groups against an all-pairs comparison."""

import numpy as np
import pytest

from tests.llm.corpus import min_reachable_ids, with_conflicting_columns
from tests.support.frames import assert_same_rows, collect_rows
from wakeline.llm.embeddings import embedding_groups

SIZE = 20


def make_vectors_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def test_groups_match_brute_force_for_clusters_chains_and_duplicates(any_scale):
    rng = np.random.default_rng(4)
    clusters = np.repeat(rng.normal(size=(12, SIZE)), 20, axis=0) + rng.normal(
        0, 0.23, (240, SIZE)
    )
    dense_cluster = rng.normal(size=SIZE) + rng.normal(0, 0.05, (200, SIZE))
    angles = np.arange(0, 4, 0.3)
    chain = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((len(angles), SIZE - 2))]
    )
    points = np.vstack(
        [clusters, dense_cluster, chain, [clusters[0]] * 30, 2 * clusters[:3]]
    ).astype("f4")
    ids = rng.permutation(len(points)).tolist()

    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    group_ids = min_reachable_ids(ids, np.argwhere(adjacency).tolist())
    expected = [
        (n, int(row.sum()) - 1, group_id, n == group_id)
        for n, row, group_id in zip(ids, adjacency, group_ids)
    ]
    input_df = make_vectors_df(any_scale, list(zip(ids, points.tolist())), "float")
    assert_same_rows(embedding_groups(input_df), expected)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
    ]
    rows += [
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [3.0]),
        (25, [5.0]),
    ]
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), None, 23]]
    expected += [(n, 3, 20, n == 20) for n in (20, 20, 21, 22)] + [
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert_same_rows(embedding_groups(make_vectors_df(spark, rows)), expected)


@pytest.mark.parametrize(
    ("rows", "links"), [([], []), ([(1, [3.0, 4.0]), (2, [1.0, 0.0])], [1, 1])]
)
def test_handles_empty_input_and_similarity_at_threshold(spark, rows, links):
    groups_df = embedding_groups(make_vectors_df(spark, rows), min_cosine=0.6)
    assert [row[1] for row in collect_rows(groups_df)] == links
