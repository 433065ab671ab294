"""Connected components of a single graph, or of many independent graphs in parallel."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from wakeline.plans.batches import map_groups
from wakeline.plans.scratch import spool

MAX_TASK_EDGES = 500_000
EDGE_COLUMNS = ("node_a", "node_b")


def connected_components(
    edges: DataFrame, graph: str | None = None, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in the edge list ``(node_a, node_b)`` with its ``component``.

    A component's label is the id of an arbitrary member node. ``graph`` names an integer column that
    identifies independent graphs. ``edges`` is read more than once, so checkpoint it first.

    Graphs with more than ``max_task_edges`` edges are reduced by randomised contraction (Bögeholz,
    Brand and Todor, 2020), which removes a roughly constant fraction of nodes per iteration, even
    from a long chain. Graphs whose edge count is within the limit are labelled locally in a task.
    """
    graph_id = col(graph) if graph else lit(0).cast("long")
    labels = _compute_components(
        edges.select(graph_id.alias("graph"), *EDGE_COLUMNS), max_task_edges
    )
    return labels.withColumnRenamed("graph", graph) if graph else labels.drop("graph")


def symmetrise_edges(edges: DataFrame, *column_pairs: Sequence[str]) -> DataFrame:
    """Emit each row twice: once unchanged and once with each given pair of columns swapped."""
    pair_cols = [name for pair in column_pairs for name in pair]
    swapped_cols = [
        col(new).alias(old) for a, b in column_pairs for old, new in ((a, b), (b, a))
    ]
    other_cols = [name for name in edges.columns if name not in pair_cols]
    return edges.select(
        *other_cols, inline(array(struct(*pair_cols), struct(*swapped_cols)))
    )


def _compute_components(
    edges: DataFrame, max_task_edges: int, depth: int = 0
) -> DataFrame:
    large_graphs = edges.groupBy("graph").count().where(col("count") > max_task_edges)
    if not large_graphs.count():
        return _label_in_tasks(edges)

    large_graphs = spool(large_graphs.select("graph"))
    large_graph_edges = edges.join(large_graphs, "graph", "left_semi")
    leaders = spool(_select_leaders(large_graph_edges, seed=depth))
    leader_labels = _compute_components(
        spool(_contract_edges(large_graph_edges, leaders)), max_task_edges, depth + 1
    )
    node_labels = leaders.join(
        leader_labels.withColumnRenamed("node", "leader"), ["graph", "leader"], "left"
    ).select("graph", "node", coalesce("component", "leader").alias("component"))
    small_graph_edges = edges.join(large_graphs, "graph", "left_anti")
    return spool(node_labels.unionByName(_label_in_tasks(small_graph_edges)))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    node_hash = xxhash64("node_a", lit(seed))
    neighbour_hash = xxhash64("node_b", lit(seed))
    candidate = when(node_hash < neighbour_hash, col("node_a")).otherwise(col("node_b"))
    return (
        symmetrise_edges(edges, EDGE_COLUMNS)
        .groupBy("graph", col("node_a").alias("node"))
        .agg(min_by(candidate, least(node_hash, neighbour_hash)).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each node with its leader, then drop self-loops and duplicate edges."""
    for endpoint in EDGE_COLUMNS:
        joined = edges.join(
            leaders.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    sorted_endpoints = least(*EDGE_COLUMNS).alias("node_a"), greatest(
        *EDGE_COLUMNS
    ).alias("node_b")
    return (
        edges.where(col("node_a") != col("node_b"))
        .select("graph", *sorted_endpoints)
        .distinct()
    )


def _label_in_tasks(edges: DataFrame) -> DataFrame:
    return map_groups(
        edges, ["graph"], [], _label_components, "graph long, node long, component long"
    )


def _label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Run vectorised union-find: repeatedly link roots to lower adjacent roots and compress paths."""
    endpoints = pd.DataFrame(
        {
            "graph": np.tile(edges["graph"], 2),
            "node": np.concatenate([edges["node_a"], edges["node_b"]]),
        }
    )
    nodes = endpoints.drop_duplicates(ignore_index=True)
    a, b = np.split(
        endpoints.groupby(["graph", "node"], sort=False).ngroup().to_numpy(), 2
    )
    root = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    return nodes.assign(component=nodes["node"].to_numpy()[root])
