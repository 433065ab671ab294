"""Connected components of the duplicate graph, with in-memory and distributed implementations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wakeline.plans.joins import skew_safe_join
from wakeline.plans.scratch import spool


class UnionFind:
    """Union-find over ``range(size)``; ``roots`` maps each node to the minimum node in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every index ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while (self.roots != self.roots[self.roots]).any():
                self.roots = self.roots[self.roots]


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (node, parent) to ``root``, its component's minimum node.

    Root nodes are omitted. Each node is attached to its smallest neighbour and the resulting trees
    are contracted until no edges remain between them. This takes a logarithmic number of passes,
    even for a long chain.
    """
    edges = spool(_orient_edges(edges))
    roots = tree_roots(edges.groupBy("node").agg(F.min("parent").alias("parent")))
    root_row_count = roots.count()
    for endpoint in ("node", "parent"):
        edges = replace_with_roots(edges, endpoint, roots, root_row_count)
    cross_edges = spool(_orient_edges(edges))
    if not cross_edges.count():
        return roots
    merged_roots = component_roots(cross_edges.distinct())
    return spool(
        replace_with_roots(
            roots, "root", merged_roots, merged_roots.count()
        ).unionByName(merged_roots)
    )


def tree_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` in a forest (node, parent) using pointer jumping."""
    pointers = spool(parents.select("node", col("parent").alias("root")))
    pointer_count = pointers.count()
    while True:
        updated = spool(
            replace_with_roots(
                pointers.withColumn("was", col("root")), "root", pointers, pointer_count
            )
        )
        if not updated.filter(col("root") != col("was")).count():
            return pointers
        pointers = updated.drop("was")


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, root_row_count: int
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, salting hot keys with another column."""
    salt_column = next(name for name in df.columns if name != column)
    root_lookup = roots.select(
        col("node").alias(column), col("root").alias("found_root")
    )
    joined = skew_safe_join(
        df, root_lookup, [column], salt_column, "left", root_row_count
    )
    return joined.withColumn(column, coalesce("found_root", column)).select(*df.columns)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return edges.filter(col("node") != col("parent")).select(*endpoints)
