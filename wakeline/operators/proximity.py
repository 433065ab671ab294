"""Fleet-wide spatial joins that find which robots are close to each other at each tick."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.operators.crowds import build_crowd_links, find_outermost_positions
from wakeline.operators.tiling import TILE_KEY, Tiling
from wakeline.plans.buckets import SHARD_ROWS, find_skewed_buckets
from wakeline.sources.tables import SAMPLE_COLUMNS

ROBOT_PAIR_KEY = ["robot_a", "robot_b"]
ID_ORDER_CONDITION = "robot_a < robot_b"


def find_close_pairs(
    samples: DataFrame,
    threshold: float = CLOSE_THRESHOLD_CM,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return one row per tick and pair of close robots, with ``robot_a < robot_b``."""
    tiling = Tiling(threshold)
    tiles = tiling.place(samples.select(*SAMPLE_COLUMNS))
    return tiling.match(
        tiles, tiles, find_skewed_buckets(tiles, TILE_KEY, shard_rows)
    ).filter(ID_ORDER_CONDITION)


def build_contact_links(
    samples: DataFrame,
    threshold: float = CLOSE_THRESHOLD_CM,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return a subset of close pairs that preserves the connected components at each tick.

    A dense cluster of n robots has about n * n close pairs but only about n links, so prefer this
    for connectivity queries. Links may be duplicated and may appear in either direction.
    """
    tiling = Tiling(threshold)
    tiles = tiling.place(samples.select(*SAMPLE_COLUMNS))
    skewed_tiles = find_skewed_buckets(tiles, TILE_KEY, shard_rows)
    sparse_tiles = (
        tiles
        if skewed_tiles is None
        else tiles.join(skewed_tiles, TILE_KEY, "left_anti")
    )
    links = tiling.match(sparse_tiles, sparse_tiles, None).filter(ID_ORDER_CONDITION)
    if skewed_tiles is None:
        return links
    skewed_samples = (
        tiles.join(skewed_tiles, TILE_KEY, "left_semi")
        .select(*SAMPLE_COLUMNS)
        .distinct()
    )
    return links.unionByName(build_crowd_links(skewed_samples, threshold))


def find_close_robots(
    new: DataFrame,
    existing: DataFrame,
    threshold: float = CLOSE_THRESHOLD_CM,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the distinct robot pairs per tick where a new position is close to an existing one.

    Unlike samples, both inputs may contain multiple positions per robot and tick.
    """
    tiling = Tiling(threshold)
    skewed_tiles = find_skewed_buckets(tiling.place(existing), TILE_KEY, shard_rows)
    if skewed_tiles is not None:
        new, existing = (
            find_outermost_positions(df, threshold) for df in (new, existing)
        )
        skewed_tiles = find_skewed_buckets(tiling.place(existing), TILE_KEY, shard_rows)
    return (
        tiling.match(tiling.place(new), tiling.place(existing), skewed_tiles)
        .filter("robot_a != robot_b")
        .select("timestamp", least(*ROBOT_PAIR_KEY), greatest(*ROBOT_PAIR_KEY))
        .toDF("timestamp", *ROBOT_PAIR_KEY)
        .distinct()
    )
