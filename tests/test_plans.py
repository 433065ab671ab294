"""Tests for the shared plan helpers, with thresholds lowered to exercise the large-data paths."""

import random
from itertools import pairwise
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lag,
    lead,
    sort_array,
    spark_partition_id,
)

from tests.support import brute_force
from tests.support.frames import assert_same_rows, make_df, collect_rows
from wakeline.functions.ticks import BLOCK_TICKS, MAX_TICK, MIN_TICK
from wakeline.plans import blocks, buckets, numbering, scratch
from wakeline.plans.batches import rebatch_by_group
from wakeline.plans.components import connected_components
from wakeline.plans.concurrency import run_concurrently
from wakeline.plans.ranges import MAX_FILTER_SPANS, RangeIndex, coalesce_spans
from wakeline.plans.runs import RunSpec, with_tick_spans
from wakeline.sources.folder import Folder

TICKS_SCHEMA = "robot_id bigint, timestamp bigint"


def test_boundary_rows_span_empty_blocks_and_bound_window_size(spark):
    ticks = [-(10**12), *range(-5, 3 * BLOCK_TICKS), 10**9, 10**15]
    padded_df = blocks.with_boundary_rows(
        make_df(spark, TICKS_SCHEMA, [(1, tick) for tick in ticks]),
        ["robot_id"],
        following=True,
    )
    window = blocks.block_window("robot_id")
    windowed_df = padded_df.withColumns(
        {
            "before": lag("timestamp").over(window),
            "after": lead("timestamp").over(window),
        }
    )
    expected = zip([None, *ticks], ticks, [*ticks[1:], None])
    assert_same_rows(
        blocks.drop_padding(windowed_df).select("before", "timestamp", "after"),
        expected,
    )
    assert (
        max(size for _, size in collect_rows(padded_df.groupBy("block").count()))
        == BLOCK_TICKS + 2
    )


def test_margin_can_exceed_block_size(spark):
    padded_df = blocks.with_margin(
        make_df(spark, TICKS_SCHEMA, [(1, 0)]), before=2 * BLOCK_TICKS, after=1
    )
    assert sorted(collect_rows(padded_df.select("block"))) == [(-1,), (0,), (1,), (2,)]


@pytest.mark.parametrize("max_step", [1, 10])
def test_runs_are_merged_across_multiple_blocks(spark, max_step):
    rng = random.Random(max_step)
    ticks = [
        t for t in range(-BLOCK_TICKS, BLOCK_TICKS) if rng.random() < 0.9 / max_step
    ]
    ticks += range(BLOCK_TICKS, 5 * BLOCK_TICKS + 7)
    expected = []
    for tick in ticks:
        if expected and tick - expected[-1][2] <= max_step:
            _, start, _, count = expected.pop()
            expected.append((1, start, tick, count + 1))
        else:
            expected.append((1, tick, tick, 1))
    df = make_df(spark, f"{TICKS_SCHEMA}, n bigint", [(1, tick, 1) for tick in ticks])
    assert_same_rows(
        RunSpec(["robot_id"], {"n": F.sum}, max_step).find(with_tick_spans(df)),
        expected,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**9])
def test_range_join_handles_all_range_sizes_with_and_without_broadcast(
    spark, max_broadcast_bytes
):
    rng = random.Random(2)
    ticks = [MIN_TICK, MAX_TICK] + [
        rng.randint(-(2**n), 2**n) for n in range(62) for _ in "abc"
    ]
    bounds = [(rng.choice(ticks), rng.choice(ticks)) for _ in range(150)]
    bounds += [
        (MIN_TICK, MAX_TICK),
        (MAX_TICK, MAX_TICK),
        (-1, -1),
        (-200, 55),
        (-200, 56),
    ]
    ranges_df = make_df(spark, "start_time bigint, end_time bigint", bounds)
    ticks_df = make_df(spark, "timestamp bigint", [(tick,) for tick in ticks])
    joined_df = RangeIndex(ranges_df, max_broadcast_bytes).join(ticks_df)
    assert_same_rows(
        joined_df, [(t, a, b) for t in ticks for a, b in bounds if a <= t <= b]
    )


def test_coalesce_spans_caps_span_count_and_preserves_widest_gaps():
    assert coalesce_spans([[9, 9], [1, 5], [2, 3], [5, 6]]) == [(1, 6), (9, 9)]
    spans = coalesce_spans([[n * n, n * n] for n in range(100)])
    unmerged = range(101 - MAX_FILTER_SPANS, 100)
    assert spans == [(0, (unmerged[0] - 1) ** 2), *[(n * n, n * n) for n in unmerged]]


def test_numbering_is_contiguous_across_partitions(many_partitions):
    keys = random.Random(3).sample(range(-(10**15), 10**15), 3000)
    df = make_df(
        many_partitions, "key bigint, size bigint", [(key, key % 5) for key in keys]
    )
    sorted_rows = [(key, key % 5) for key in sorted(keys)]

    numbered_df = numbering.with_row_number(df, ["key"], "n")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        numbered_df, [(n, *row) for n, row in enumerate(sorted_rows, start=1)]
    )

    expected = [
        (size, key, sum(other % 5 < size for other in keys))
        for key, size in sorted_rows
    ]
    assert_same_rows(numbering.with_group_offset(df, ["size"], "offset"), expected)


def test_skewed_bucket_is_sharded_without_dropping_or_duplicating_matches(spark):
    rows = [
        (0 if robot_id < 100 else robot_id // 3, robot_id) for robot_id in range(300)
    ]
    df = make_df(spark, "bucket bigint, robot_id bigint", rows)
    assert buckets.find_skewed_buckets(df, ["bucket"]) is None

    skewed_df = buckets.find_skewed_buckets(df, ["bucket"], shard_rows=10)
    assert collect_rows(skewed_df) == [(0, 10)]
    joined_df = buckets.join_on_buckets(df, df, ["bucket"], skewed_df)
    expected = [
        (a, b) for bucket_a, a in rows for bucket_b, b in rows if bucket_a == bucket_b
    ]
    assert_same_rows(joined_df.select("a.robot_id", "b.robot_id"), expected)
    key_counts_df = joined_df.groupBy("bucket", "left_shard", "right_shard").count()
    assert key_counts_df.agg(F.max("count")).first()[0] < 500


@pytest.mark.parametrize("max_task_edges", [40, 10**6])
def test_connected_components_of_path_star_and_random_graphs(spark, max_task_edges):
    rng = random.Random(4)
    graphs = {
        0: list(pairwise(range(400))),
        1: [(2**62 + 1, leaf) for leaf in range(200)] + [(-1, -1)],
        2: [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
        3: [(1, 2), (2, 1), (3, 4)],
    }
    rows = [(graph_id, *edge) for graph_id, edges in graphs.items() for edge in edges]
    edges_df = make_df(spark, "tick bigint, node_a bigint, node_b bigint", rows)
    labels_df = connected_components(edges_df, "tick", max_task_edges)
    actual_df = labels_df.groupBy("tick", "component").agg(
        sort_array(collect_list("node"))
    )
    expected = [
        (n, sorted(nodes))
        for n in graphs
        for nodes in brute_force.components(graphs[n])
    ]
    assert sorted(
        (graph_id, nodes) for graph_id, _, nodes in collect_rows(actual_df)
    ) == sorted(expected)


def test_rebatching_never_splits_a_group():
    keys = [1] * 25 + [2] * 3 + [3] * 2 + list(range(4, 30))
    frames = [
        pd.DataFrame({"key": keys[start : start + 5]})
        for start in range(0, len(keys), 5)
    ]
    batches = [
        batch["key"].tolist()
        for batch in rebatch_by_group(frames, ["key"], batch_rows=8)
    ]
    assert len(batches) > 2
    assert sum(batches, []) == keys
    assert all(batch[-1] != next_batch[0] for batch, next_batch in pairwise(batches))


def test_spool_writes_to_configured_checkpoint_dir(spark):
    spooled_df = scratch.spool(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in spooled_df.inputFiles()
    )


def test_temporary_spools_deletes_only_spools_created_in_scope(spark):
    def spool_exists(df):
        return Folder(spark, scratch.get_checkpoint_dir(spark)).exists(
            df.inputFiles()[0]
        )

    outer_df = scratch.spool(spark.range(1))
    with scratch.temporary_spools():
        inner_dfs = run_concurrently(
            spark, lambda size: scratch.spool(spark.range(size)), [2, 3]
        )
        assert all(map(spool_exists, inner_dfs.values()))
    assert spool_exists(outer_df) and not any(map(spool_exists, inner_dfs.values()))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
