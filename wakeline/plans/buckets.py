"""Joins on bucket keys, with salting to split skewed buckets into shards.

Callers choose buckets in which most rows are true matches, such as a small floor area at one tick,
so the cost is proportional to the output size. A skewed bucket is small in bytes but produces many
matches, so Spark's built-in skew handling does not detect it and it is salted here instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wakeline.plans.scratch import spool

SHARD_ROWS = 1024
SAMPLES_PER_SHARD = 16


def find_skewed_buckets(
    df: DataFrame, keys: Sequence[str], shard_rows: int = SHARD_ROWS
) -> DataFrame | None:
    """Return the buckets that need multiple ``shards``, or None in the usual case of no skew.

    Sizes are estimated from a sample to avoid a full shuffle. The estimates only affect how work is
    partitioned; every row still takes part in the join.
    """
    fraction = min(1.0, SAMPLES_PER_SHARD / shard_rows)
    shard_count = ceil(count("*") / (fraction * shard_rows)).alias("shards")
    skewed_buckets = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(shard_count)
        .filter(col("shards") > 1)
    )
    return spool(skewed_buckets) if skewed_buckets.count() else None


def join_on_buckets(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_buckets: DataFrame | None,
) -> DataFrame:
    """Join two DataFrames on integer bucket keys, aliasing the sides as ``a`` and ``b``.

    Skewed buckets are salted so that each combination of left and right shard has its own join key.
    """
    if skewed_buckets is not None:
        left = _salt_rows(left, keys, skewed_buckets, "left_shard", "right_shard")
        right = _salt_rows(right, keys, skewed_buckets, "right_shard", "left_shard")
        keys = [*keys, "left_shard", "right_shard"]
    left_keys, right_keys = ([col(f"{side}.{key}") for key in keys] for side in "ab")

    # A single 64-bit join key lets Spark use its much faster radix sort. The columns are still
    # compared exactly, using XOR so that the planner does not extract them as extra join keys.
    same_bucket = xxhash64(*left_keys) == xxhash64(*right_keys)
    for key, right_key in zip(left_keys, right_keys):
        same_bucket &= key.bitwiseXOR(right_key) == 0
    return (
        left.alias("a")
        .join(right.hint("merge").alias("b"), same_bucket)
        .drop(*right_keys)
    )


def _salt_rows(
    df: DataFrame,
    keys: Sequence[str],
    skewed_buckets: DataFrame,
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    shard_count = coalesce("shards", lit(1))
    return df.join(skewed_buckets, list(keys), "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), shard_count).alias(salt_col),
        explode(sequence(lit(0).cast("long"), shard_count - 1)).alias(replica_col),
    )
