"""Group near-duplicate embeddings using an exact pigeonhole join over subspaces.

Each block of ``subspaces`` is range-joined on its own grid. Candidates are verified on the full
vectors in the task that finds them, and a link is counted only in the first block that matches it.
Tasks return each vector's link count and a spanning forest, never the pairs.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    equal_null,
    exists,
    forall,
    inline,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm.arrays import to_list_array, to_struct_array, list_array_to_matrix
from wakeline.llm.graphs import UnionFind, component_roots, replace_with_roots
from wakeline.llm.subspaces import Subspaces, rescale_vectors
from wakeline.llm.tiles import Tile, map_tiles, get_shard_count
from wakeline.plans.joins import skew_safe_join, with_group_aggregates
from wakeline.plans.scratch import checkpoint, spool, temporary_spools

MIN_COSINE = 0.95
BLOCK_SIZE = 8
# Target total number of vector components per cell; larger cells are split into tiles.
CELL_COMPONENTS = 1 << 19
PROBE_TO_BUILD_RATIO = 4
MIN_CELLS = 4
# Grid boundaries are the quantiles of a sample of this size. It affects only the partitioning.
GRID_SAMPLE_SIZE = 4096
BUILD_BATCH_SIZE = 32
LINK_RESULTS_SCHEMA = "node long, links long, parent long"


def embedding_groups(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row (vec_id, embedding).

    Two vectors are linked exactly when their double-precision cosine similarity is at least
    ``min_cosine``; identical vectors always are. Each connected component is labelled with its
    lowest id, and that row is kept. A vector that is null, empty or zero, or has a null or
    non-finite element, has no links; vectors of different dimensions are never linked. A row with a
    null id has no links and is kept with a null component. Duplicate rows are separate vectors,
    linked to each other. Other columns are ignored, and empty input produces an empty result.
    """
    if not (-1 <= min_cosine <= 1 and block_size >= 1):
        raise ValueError("min_cosine must lie in [-1, 1] and block_size be positive.")
    rows = vectors.select(
        "vec_id", when(_is_linkable(), col("embedding")).alias("embedding")
    )
    with temporary_spools():
        points = rows.dropna().groupBy("embedding")
        points = points.agg(
            F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
        )
        points = spool(points.withColumn("node", monotonically_increasing_id()))
        link_results = spool(_find_links(points, min_cosine, block_size))
        roots = component_roots(link_results)

        link_counts = link_results.groupBy("node").agg(F.sum("links").alias("links"))
        points = points.join(link_counts, "node", "left").withColumnRenamed(
            "node", "component"
        )
        points = replace_with_roots(points, "component", roots, roots.count())
        min_id = F.min("least_id").alias("component_id")
        points = with_group_aggregates(points, ["component"], "least_id", min_id)
        groups = skew_safe_join(rows, points, ["embedding"], "vec_id", "left").select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
        return checkpoint(groups).withColumn(
            "kept", equal_null("vec_id", "component_id")
        )


def _is_linkable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _find_links(points: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return, per tile, each ``node`` with its ``links`` count and spanning forest ``parent``."""
    dim_counts = (
        points.groupBy(size("embedding")).count().filter(col("count") > 1).collect()
    )
    results = [points.sparkSession.createDataFrame([], LINK_RESULTS_SCHEMA).limit(0)]
    for dim, count in dim_counts:
        dim_points = points.filter(size("embedding") == dim).select(
            "node", "copies", "embedding"
        )
        sample_df = dim_points.sample(
            min(1.0, 2 * GRID_SAMPLE_SIZE / count), seed=0
        ).select("embedding")
        sample = (
            sample_df.orderBy(xxhash64("embedding"))
            .limit(GRID_SAMPLE_SIZE)
            .toArrow()["embedding"]
        )
        rows_per_cell = max(CELL_COMPONENTS // dim, 1)
        num_cells = max(count / rows_per_cell, MIN_CELLS)
        space = Subspaces.fit(
            list_array_to_matrix(sample.combine_chunks()),
            min_cosine,
            block_size,
            num_cells,
        )
        verify = partial(_verify_tile, space, min_cosine)
        assigned = _assign_cells(dim_points, space, rows_per_cell)
        results.append(
            map_tiles(assigned, ["block", "cell"], verify, LINK_RESULTS_SCHEMA)
        )
    return reduce(DataFrame.union, results)


def _assign_cells(points: DataFrame, space: Subspaces, rows_per_cell: int) -> DataFrame:
    """Replicate each point to every ``block`` and ``cell`` where it is a build or probe row."""

    def compute_cells(vectors: pa.Array) -> pa.Array:
        projected = space.project(list_array_to_matrix(vectors))
        block_cells = [block.cells(projected) for block in space.blocks]
        block = np.repeat(
            np.arange(len(block_cells), dtype=np.int32),
            [len(row) for row, *_ in block_cells],
        )
        row, cell, is_build = map(np.concatenate, zip(*block_cells))
        order = np.argsort(row)
        cell_structs = to_struct_array(
            block=block[order], cell=cell[order], is_host=is_build[order]
        )
        return to_list_array(
            cell_structs, np.searchsorted(row[order], np.arange(len(vectors) + 1))
        )

    cells_udf = arrow_udf(
        compute_cells, "array<struct<block: int, cell: long, is_host: boolean>>"
    )
    assigned = points.withColumn("places", cells_udf.asNondeterministic()("embedding"))
    assigned = assigned.select(*points.columns, inline("places"))
    counts = count_if("is_host").alias("hosts"), count_if(~col("is_host")).alias(
        "guests"
    )
    shard_counts = {
        "host_shards": get_shard_count(col("hosts"), rows_per_cell),
        "guest_shards": get_shard_count(
            col("guests"), rows_per_cell * PROBE_TO_BUILD_RATIO
        ),
    }
    skewed_cells = spool(
        assigned.groupBy("block", "cell")
        .agg(*counts)
        .filter(sum(shard_counts.values()) > 2)
    )
    assigned = skew_safe_join(
        assigned, skewed_cells, ["block", "cell"], "node", "left", skewed_cells.count()
    )
    return assigned.withColumns(shard_counts).drop("hosts", "guests")


def _verify_tile(
    space: Subspaces, min_cosine: float, tile: Tile
) -> tuple[np.ndarray, ...]:
    vectors, norms = rescale_vectors(list_array_to_matrix(tile.rows["embedding"]))
    points = space.project(vectors)
    copies = tile["copies"]
    *earlier_blocks, block = space.blocks[: tile["block"][0] + 1]
    left = block.as_left(points[: tile.hosts])
    right = block.as_right(points)
    link_counts = np.zeros(len(points), np.int64)
    forest = UnionFind(len(points))

    for start in range(0, tile.hosts, BUILD_BATCH_SIZE):
        build_idx = np.arange(start, min(start + BUILD_BATCH_SIZE, tile.hosts))
        probe_start = max(tile.partners_from, start + 1)
        is_candidate = block.within_budget(left[build_idx], right[:, probe_start:])
        probe_idx = np.flatnonzero(is_candidate.any(axis=0)) + probe_start
        linked = is_candidate[:, probe_idx - probe_start] & (
            build_idx[:, None] < probe_idx
        )
        cosines = (
            vectors[build_idx]
            @ vectors[probe_idx].T
            / np.outer(norms[build_idx], norms[probe_idx])
        )
        linked &= cosines >= min_cosine
        for earlier_block in earlier_blocks:
            if not linked.any():
                break
            linked &= ~earlier_block.within_budget(
                earlier_block.as_left(points[build_idx]),
                earlier_block.as_right(points[probe_idx]),
            )
        link_counts[build_idx] += linked @ copies[probe_idx]
        link_counts[probe_idx] += copies[build_idx] @ linked
        row, column = np.nonzero(linked)
        forest.join(build_idx[row], probe_idx[column])

    linked_idx = np.flatnonzero(link_counts)
    return (
        tile["node"][linked_idx],
        link_counts[linked_idx],
        tile["node"][forest.roots[linked_idx]],
    )
