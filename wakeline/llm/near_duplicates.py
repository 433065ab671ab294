"""Cluster near-duplicate documents using MinHash LSH and odd sketches.

1. Collapse documents with identical shingle sets into one node.
2. Assign similar nodes to the same buckets using LSH bands.
3. Compare each node with its nearest bucket leader (a bucket's minimum node) by sketch distance.
   This connects most of a duplicate cluster of any size with one comparison per member.
4. In buckets that still span several components, filter pairs by sketch distance, tile by tile.
   Pairs within a bucket's largest component are skipped.
5. Verify the remaining candidates between blocks of similar texts, so that each text is shuffled
   once per candidate block instead of once per pair.

Every match is verified on the full shingle sets, and large buckets are never truncated.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from wakeline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_sums,
    list_array_to_matrix,
    gather_lists,
)
from wakeline.llm.documents import document_key, to_keyed_rows, exclude_documents
from wakeline.llm.graphs import (
    UnionFind,
    component_roots,
    replace_with_roots,
    tree_roots,
)
from wakeline.llm.minhash import (
    Similarity,
    hamming_distance,
    pairwise_hamming_distances,
)
from wakeline.llm.tiles import Tile, map_tiles, get_shard_count
from wakeline.plans.concurrency import run_concurrently
from wakeline.plans.joins import skew_safe_join, with_join_hint, with_group_aggregates
from wakeline.plans.scratch import checkpoint, spool, temporary_spools

SHARD_SKETCHES = 1024
BLOCK_BYTES = 4 << 20
# Fixed overhead added to each text's size to limit the number of short texts in a block.
BYTES_PER_TEXT = 4096
# Approximate size of a row with a sketch, relative to a narrow row.
SKETCH_ROW_WEIGHT = 4


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum ID in the connected component, and that document is kept. Null
    texts and texts without words never match. Rows with a null ID never match either, and are kept
    with a null component. Duplicate rows get identical results, while rows that share only an ID
    are separate documents. Texts are compared in full regardless of length, and the threshold is
    inclusive. Other columns are ignored. Empty input produces empty output.
    """
    grouped = _with_group_representative(documents, similarity)
    doc_id = col("key.doc_id")
    representative_id = col("first.doc_id")
    is_kept = doc_id.eqNullSafe(representative_id)
    return grouped.select(
        doc_id,
        "n_shingles",
        representative_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep each group's representative row (see ``near_duplicate_groups``), preserving all columns.

    Duplicate rows are reduced to one, unless they cannot match (null ID, null text or no words).
    """
    linkable = _with_group_representative(documents, similarity).filter(_is_linkable())
    is_representative = col("key") == col("first")
    key_counts = linkable.groupBy("key", is_representative.alias("is_first")).count()
    duplicates = checkpoint(key_counts.filter(~col("is_first") | (col("count") > 1)))
    unique_documents = exclude_documents(documents, duplicates)

    repeated_keys = duplicates.filter("is_first").select("key")
    if not (count := repeated_keys.count()):
        return unique_documents
    deduplicated = (
        to_keyed_rows(documents)
        .join(with_join_hint(repeated_keys, count), "key")
        .dropDuplicates(["key"])
    )
    return unique_documents.union(deduplicated.select("row.*"))


def _is_linkable():
    return (col("n_shingles") > 0) & col("key.doc_id").isNotNull()


def _with_group_representative(
    documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and group representative's key (``first``)."""
    with temporary_spools():
        signature = similarity.signature("text").alias("signature")
        signatures = documents.select(
            document_key(), octet_length("text").alias("bytes"), signature
        )
        signatures = spool(signatures.select("key", "bytes", "signature.*"))
        example = F.min(struct("key", "bytes", "bands", "sketch")).alias("example")
        shingle_sets = (
            signatures.filter(_is_linkable()).groupBy("fingerprint").agg(example)
        )
        node_id = monotonically_increasing_id().alias("node")
        shingle_sets = spool(shingle_sets.select(node_id, "fingerprint", "example.*"))

        roots = _cluster_shingle_sets(shingle_sets, documents, similarity)
        components = shingle_sets.select(
            "fingerprint", "key", col("node").alias("component")
        )
        components = replace_with_roots(components, "component", roots, roots.count())
        representatives = with_group_aggregates(
            components, ["component"], "key", F.min("key").alias("first")
        )
        df = signatures.select("key", "n_shingles", "fingerprint")
        df = skew_safe_join(
            df,
            representatives.select("fingerprint", "first"),
            ["fingerprint"],
            "key",
            "left",
        )
        representative_key = when(_is_linkable(), col("first")).otherwise(col("key"))
        return checkpoint(
            df.select("key", "n_shingles", representative_key.alias("first"))
        )


def _cluster_shingle_sets(
    shingle_sets: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node in its component."""
    node_buckets = shingle_sets.select("node", explode("bands").alias("bucket"))
    bucket_aggs = F.min("node").alias("leader"), F.count("*").alias("size")
    members = with_group_aggregates(
        node_buckets, ["bucket"], "node", *bucket_aggs, having=col("size") > 1
    )
    members = spool(members.drop("size"))
    candidates = shingle_sets.join(members.select("node").distinct(), "node")
    candidates = spool(candidates.select("node", "key", "bytes", "sketch"))
    count = candidates.count()
    candidate_keys = with_join_hint(candidates.select("key", "node"), count)
    texts = (
        documents.select(document_key(), "text")
        .join(candidate_keys, "key")
        .select("node", "text")
    )

    leaders = _find_candidate_leaders(
        members, candidates, count, similarity.sketch_limit()
    )
    texts, leaders = _map_concurrently(spool, texts.dropDuplicates(["node"]), leaders)
    components, neighbourhoods = _map_concurrently(
        tree_roots,
        _verify_leaders(leaders, texts, similarity),
        leaders.select("node", col("least").alias("parent")),
    )
    nodes = _assign_blocks(candidates, count, components, neighbourhoods)
    candidate_blocks = _screen_buckets(members, nodes, count, similarity.sketch_limit())
    verified_edges = _verify_candidates(
        candidate_blocks, nodes, count, texts, similarity
    )
    return component_roots(components.toDF("node", "parent").union(verified_edges))


def _map_concurrently(func, *tables: DataFrame) -> list[DataFrame]:
    return list(run_concurrently(tables[0].sparkSession, func, tables).values())


def _find_candidate_leaders(
    members: DataFrame, candidates: DataFrame, count: int, limit: int
) -> DataFrame:
    """Find each node's ``nearest`` and minimum (``least``) bucket leader within ``limit`` bits."""
    sketches = candidates.select("node", "sketch")
    weighted_count = count * SKETCH_ROW_WEIGHT
    pairs = (
        members.filter(col("node") != col("leader")).select("node", "leader").distinct()
    )
    pairs = skew_safe_join(
        pairs,
        sketches.toDF("leader", "led_by"),
        ["leader"],
        "node",
        table_rows=weighted_count,
    )
    return (
        pairs.join(with_join_hint(sketches, weighted_count), "node")
        .withColumn("distance", hamming_distance("sketch", "led_by"))
        .filter(col("distance") <= limit)
        .groupBy("node")
        .agg(
            min_by("leader", "distance").alias("nearest"),
            F.min("leader").alias("least"),
        )
    )


def _verify_leaders(
    leaders: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs = leaders.select("node", col("nearest").alias("parent"))
    pairs = skew_safe_join(
        pairs, texts.toDF("parent", "parent_text"), ["parent"], "node"
    )
    return pairs.join(texts, "node").filter(similarity.links("text", "parent_text"))


def _assign_blocks(
    candidates: DataFrame, count: int, components: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return each node's sketch, current ``component`` and bounded ``block`` of similar texts."""
    nodes = candidates.withColumns(
        {"component": col("node"), "neighbourhood": col("node")}
    )
    nodes = replace_with_roots(nodes.drop("key"), "component", components, count)
    nodes = replace_with_roots(nodes, "neighbourhood", neighbourhoods, count)
    total_bytes = F.sum(col("bytes").cast("long") + BYTES_PER_TEXT).alias("load")
    nodes = with_group_aggregates(nodes, ["neighbourhood"], "node", total_bytes)
    shard = pmod(xxhash64("node"), get_shard_count(col("load"), BLOCK_BYTES))
    block = xxhash64("neighbourhood", shard).alias("block")
    return spool(nodes.select("node", "component", block, "sketch"))


def _screen_buckets(
    members: DataFrame, nodes: DataFrame, count: int, limit: int
) -> DataFrame:
    """Pair each ``node`` with every ``other_block`` holding a candidate from another component."""
    members = members.drop("leader").join(
        with_join_hint(nodes, count * SKETCH_ROW_WEIGHT), "node"
    )
    unresolved_buckets = spool(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            F.max("count").alias("guests"),
            (F.sum("count") - F.max("count")).alias("hosts"),
        )
        .filter(col("hosts") > 0)
    )
    df = skew_safe_join(
        members,
        unresolved_buckets,
        ["bucket"],
        "node",
        table_rows=unresolved_buckets.count(),
    ).select(
        *members.columns,
        (col("component") != col("largest")).alias("is_host"),
        get_shard_count(col("hosts"), SHARD_SKETCHES).alias("host_shards"),
        get_shard_count(col("guests"), SHARD_SKETCHES).alias("guest_shards"),
    )
    # A node has mostly the same candidate blocks in every bucket, so merge lists before exploding.
    block_lists = map_tiles(
        df, ["bucket"], partial(_screen_tile, limit), "node long, blocks array<long>"
    )
    merged = block_lists.groupBy("node").agg(
        flatten(collect_set("blocks")).alias("blocks")
    )
    return merged.select("node", explode(array_distinct("blocks")).alias("other_block"))


def _verify_candidates(
    candidate_blocks: DataFrame,
    nodes: DataFrame,
    count: int,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return verified edges (node, parent) between components, as a spanning forest per tile."""
    low_block = least("block", "other_block")
    high_block = greatest("block", "other_block")
    df = candidate_blocks.join(
        with_join_hint(nodes, count * SKETCH_ROW_WEIGHT), "node"
    ).join(texts, "node")
    df = df.withColumns(
        {"low": low_block, "high": high_block, "is_host": col("block") == low_block}
    )
    df = df.withColumns({"host_shards": lit(1), "guest_shards": lit(1)})
    verify = partial(_verify_tile, similarity, similarity.sketch_limit())
    return map_tiles(df, ["low", "high"], verify, "node long, parent long")


def _candidate_mask(tile: Tile, right_start: int, limit: int) -> np.ndarray:
    """Return a (hosts, rows) mask of cross-component pairs within the sketch distance limit."""
    sketches = list_array_to_matrix(tile.rows["sketch"])
    components = tile["component"]
    mask = components[: tile.hosts, None] != components
    mask[:, :right_start] = False
    distances = pairwise_hamming_distances(
        sketches[: tile.hosts], sketches[right_start:]
    )
    mask[:, right_start:] &= distances <= limit
    return mask


def _screen_tile(limit: int, tile: Tile) -> tuple[np.ndarray, pa.Array]:
    left, right = np.nonzero(_candidate_mask(tile, tile.partners_from, limit))
    block_ids, block_idx = np.unique(tile["block"], return_inverse=True)
    block_mask = np.zeros((len(block_idx), len(block_ids)), bool)
    block_mask[left, block_idx[right]] = block_mask[right, block_idx[left]] = True
    row_idx, other_block_idx = np.nonzero(block_mask)
    candidate_rows, counts = np.unique(row_idx, return_counts=True)
    return tile["node"][candidate_rows], to_list_array(
        block_ids[other_block_idx], lengths_to_offsets(counts)
    )


def _verify_tile(
    similarity: Similarity, limit: int, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    is_same_block = tile["low"][0] == tile["high"][0]
    mask = np.triu(_candidate_mask(tile, 0 if is_same_block else tile.hosts, limit))
    shingle_sets = similarity.shingle_sets(tile.rows["text"])
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingles = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    component_ids, component_idx = np.unique(tile["component"], return_inverse=True)
    forest = UnionFind(len(component_ids))
    shingle_to_row = np.full(len(unique_shingles), -1)
    sizes = np.diff(offsets)

    for row_idx in np.flatnonzero(mask.any(axis=1)):
        roots = forest.roots[component_idx]
        candidates = np.flatnonzero(mask[row_idx] & (roots != roots[row_idx]))
        shingle_to_row[shingles[offsets[row_idx] : offsets[row_idx + 1]]] = row_idx
        positions, candidate_offsets = gather_lists(offsets, candidates)
        intersection_sizes = list_sums(
            shingle_to_row[shingles[positions]] == row_idx, candidate_offsets
        )
        matches = candidates[
            similarity.reached(intersection_sizes, sizes[row_idx], sizes[candidates])
        ]
        forest.join(
            np.full(len(matches), component_idx[row_idx]), component_idx[matches]
        )
    merged_idx = np.flatnonzero(forest.roots != np.arange(len(component_ids)))
    return component_ids[merged_idx], component_ids[forest.roots[merged_idx]]
