"""Route similarity search. A route is the set of grid cells a robot visited.

MinHash LSH generates candidate pairs, and each candidate's exact Jaccard similarity is then
computed. Identical routes are deduplicated before the search and expanded to robots in the result.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from wakeline.functions.bitsets import bit_mask
from wakeline.functions.geometry import grid_cell
from wakeline.plans.buckets import find_skewed_buckets, join_on_buckets
from wakeline.plans.scratch import checkpoint

HASHES_PER_BAND = 4
SUPERCELL_BITS = 8
PATCH_KEY = ["patch_x", "patch_y"]


def similar_routes(
    samples: DataFrame,
    min_similarity: float = 0.5,
    cell_cm: float = 2.0,
    min_cells: int = 10,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Find robot pairs whose routes have a Jaccard similarity of at least ``min_similarity``.

    There are no false positives. A pair exactly at the threshold is missed with probability
    ``false_negative_rate``, and more similar pairs far less often.
    """
    if not 0 < min_similarity < 1:
        raise ValueError("The least similarity must lie strictly between 0 and 1.")
    cells = checkpoint(samples.select("robot_id", *grid_cell(cell_cm)).distinct())
    robot_routes = checkpoint(_assign_route_ids(cells, min_cells))
    routes = robot_routes.filter("robot_id = route").select("route", "size")
    cells = cells.withColumnRenamed("robot_id", "route").join(
        routes, "route", "left_semi"
    )

    band_count = math.ceil(
        math.log(false_negative_rate) / math.log1p(-(min_similarity**HASHES_PER_BAND))
    )
    buckets = checkpoint(_compute_lsh_buckets(cells, band_count).join(routes, "route"))
    candidates = (
        join_on_buckets(
            buckets, buckets, ["bucket"], find_skewed_buckets(buckets, ["bucket"])
        )
        .filter("(a.size, a.route) < (b.size, b.route)")
        .filter(col("a.size") / col("b.size") >= min_similarity)
        .selectExpr("a.route", "b.route AS other_route", "a.size + b.size AS sizes")
        .distinct()
    )
    similar_pairs = _count_shared_cells(candidates, cells).filter(
        col("similarity") >= min_similarity
    )
    identical_pairs = routes.select("route", "route", "size", lit(1.0))
    return _expand_to_robot_pairs(similar_pairs.union(identical_pairs), robot_routes)


def _assign_route_ids(cells: DataFrame, min_cells: int) -> DataFrame:
    """Return each robot's route ``size`` and route id: the lowest robot id with equal checksums."""
    checksums = [bit_xor(xxhash64(lit(seed), "cell_x", "cell_y")) for seed in (-1, -2)]
    route_key = ["size", "low_sum", "high_sum"]
    fingerprints = (
        cells.groupBy("robot_id")
        .agg(count("*"), *checksums)
        .toDF("robot_id", *route_key)
    )
    fingerprints = fingerprints.filter(col("size") >= min_cells)
    route_ids = fingerprints.groupBy(route_key).agg(F.min("robot_id").alias("route"))
    return fingerprints.join(route_ids, route_key).select("robot_id", "route", "size")


def _compute_lsh_buckets(cells: DataFrame, band_count: int) -> DataFrame:
    """Compute one ``bucket`` per route and band. Routes share it if all the band's MinHashes match.

    Cells are first repartitioned by route and supercell. This spreads a very large route over many
    tasks and lets a typical one be aggregated map-side before the bands are shuffled.
    """
    supercell = [shiftright(name, SUPERCELL_BITS) for name in ("cell_x", "cell_y")]
    band = explode(sequence(lit(1), lit(band_count))).alias("band")
    seeds = [col("band") * HASHES_PER_BAND + row for row in range(HASHES_PER_BAND)]
    return (
        cells.repartition("route", *supercell)
        .withColumn("cell", xxhash64("cell_x", "cell_y"))
        .select("route", "cell", band)
        .groupBy("route", "band")
        .agg(
            xxhash64(*[F.min(xxhash64("cell", seed)) for seed in seeds]).alias("bucket")
        )
        .drop("band")
    )


def _count_shared_cells(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Count shared cells using a 64-bit bitmap per 8x8 patch, joining from the smaller route."""
    bit_index = pmod("cell_x", lit(8)) * 8 + pmod("cell_y", lit(8))
    patch_columns = [
        shiftright(f"cell_{axis}", 3).alias(f"patch_{axis}") for axis in "xy"
    ]
    bitmaps = cells.groupBy("route", *patch_columns).agg(
        bit_or(bit_mask(bit_index)).alias("cells")
    )
    shared_count = F.sum(bit_count(col("cells").bitwiseAND(col("other_cells"))))
    return (
        candidates.join(bitmaps, "route")
        .join(
            bitmaps.toDF("other_route", *PATCH_KEY, "other_cells"),
            ["other_route", *PATCH_KEY],
        )
        .groupBy("route", "other_route", "sizes")
        .agg(
            shared_count.alias("shared_cells"),
            (shared_count / (col("sizes") - shared_count)).alias("similarity"),
        )
        .drop("sizes")
    )


def _expand_to_robot_pairs(
    route_pairs: DataFrame, robot_routes: DataFrame
) -> DataFrame:
    """Expand each route pair into the pairs of robots with those routes."""
    left = route_pairs.join(robot_routes, "route")
    right = robot_routes.select("robot_id", col("route").alias("other_route"))
    return (
        join_on_buckets(
            left, right, ["other_route"], find_skewed_buckets(right, ["other_route"])
        )
        .filter("route != other_route OR a.robot_id < b.robot_id")
        .select(
            least("a.robot_id", "b.robot_id").alias("robot_a"),
            greatest("a.robot_id", "b.robot_id").alias("robot_b"),
            "shared_cells",
            "similarity",
        )
    )
