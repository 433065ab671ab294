"""Range-partition records into shards of nearly equal size, using only built-in Spark functions.

Split points are quantiles of a size-weighted sample. The resulting ranges are measured, and
oversized ones are repeatedly resampled and split, within a single key if necessary. Ranges are much
smaller than shards and each is sorted in one task. This gives every record an exact global byte
offset, which determines its shard.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from wakeline.llm.documents import unpack_rows
from wakeline.plans.scratch import checkpoint

RANGES_PER_SHARD = 50
SAMPLES_PER_RANGE = 24
MAX_RANGE_SIZE_FACTOR = 2
HASH_RANGE = 1 << 53
# A record's sort key is its hex-encoded key, a separator and a hash of its id. Both separators sort
# before all hex digits, so key + KEY_START splits just before a key's records and key + KEY_END
# just after them.
KEY_START, KEY_END = "-", "."


def assign_shards(
    records: DataFrame, key: Column, record_id: Column, size: Column, num_shards: int
) -> DataFrame:
    """Add or replace zero-based ``shard`` and ``slot``, preserving all rows and other columns.

    Shards and slots follow the byte order of a string or binary ``key``; pass a hash to randomise
    the order. Records with equal keys stay together unless their total size exceeds one range (at
    most 1/50 of a shard), in which case they are split by ``record_id``. A shard's size therefore
    differs from the mean by at most one range or the largest record. With very few records, some
    shards are empty.

    A null key sorts as an empty key, and sizes that are null or below 1 count as 1. Null record ids
    are allowed. Duplicate rows get consecutive slots, and empty input produces empty output.
    ``records`` is read twice and shuffled once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    order = concat_ws(
        KEY_START, coalesce(F.hex(key), lit("")), F.hex(xxhash64(record_id))
    )
    weight = greatest(size.cast("long"), lit(1))
    rows = records.select(
        order.alias("order"), weight.alias("size"), struct("*").alias("row")
    )
    keys = checkpoint(rows.drop("row"))

    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges, target_size = _balanced_ranges(
        keys, max(num_shards * RANGES_PER_SHARD, num_partitions)
    )
    counts = dict(
        _with_rank_and_shard(keys, ranges, target_size, num_shards)
        .groupBy("shard")
        .count()
        .collect()
    )
    first_rank = _prefix_sums_literal(
        [counts.get(shard, 0) for shard in range(num_shards)]
    )[col("shard")]
    sharded = _with_rank_and_shard(rows, ranges, target_size, num_shards)
    return unpack_rows(sharded, shard=col("shard"), slot=col("rank") - first_rank)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _balanced_ranges(keys: DataFrame, wanted: int) -> tuple[list[Row], float]:
    """Split oversized ranges until none can be split further; return the ranges and target size.

    Only a few dozen rows per requested range are collected to the driver, regardless of data size.
    """
    ranges = _measure(keys, [])
    target_size = sum(r.size for r in ranges) / wanted
    while oversized := [
        r
        for r in ranges
        if r.size > MAX_RANGE_SIZE_FACTOR * target_size and r.low != r.high
    ]:
        sample = _weighted_sample(
            keys, oversized, target_size / SAMPLES_PER_RANGE, seed=len(ranges)
        )
        sort_keys = [row.order for row in sample]
        split_points = {r.low for r in ranges}
        for key_range in oversized:
            range_sample = sample[
                bisect_left(sort_keys, key_range.low) : bisect_right(
                    sort_keys, key_range.high
                )
            ]
            split_points |= _compute_split_points(key_range, range_sample, target_size)
        ranges = _measure(keys, sorted(split_points))
    return ranges, target_size


def _measure(keys: DataFrame, split_points: list[str]) -> list[Row]:
    """Collect the bounds, total size and row count of each non-empty range, in key order."""
    range_stats = keys.groupBy(_bisect_split_points(split_points).alias("range")).agg(
        F.min("order").alias("low"),
        F.max("order").alias("high"),
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
    )
    return sorted(range_stats.collect())


def _weighted_sample(
    keys: DataFrame, ranges: list[Row], interval: float, seed: int
) -> list[Row]:
    """Sample about one record per ``interval`` bytes of ``ranges``, with its sample ``weight``."""
    in_range = col("order") <= get(
        _string_array_literal([r.high for r in ranges]), _get_range_index(ranges)
    )
    uniform = pmod(xxhash64("order", lit(seed)), lit(HASH_RANGE)) / HASH_RANGE
    sampled = keys.filter((uniform * interval < col("size")) & in_range)
    weight = F.sum(greatest(col("size").cast("double"), lit(interval))).alias("weight")
    return sorted(sampled.groupBy("order").agg(weight).collect())


def _compute_split_points(
    key_range: Row, sample: list[Row], target_size: float
) -> set[str]:
    """Return split points at sample quantiles, on key boundaries unless the range has one key."""
    has_multiple_keys = _extract_key(key_range.low) != _extract_key(key_range.high)
    quantile_counts, cum_weight = Counter(), 0.0
    for order, weight in sample:
        num_crossed = int(
            (cum_weight + weight) // target_size - cum_weight // target_size
        )
        quantile_counts[
            _extract_key(order) if has_multiple_keys else order
        ] += num_crossed
        cum_weight += weight

    if has_multiple_keys:
        split_points = {key + KEY_START for key in +quantile_counts}
        split_points |= {
            key + KEY_END for key, count in quantile_counts.items() if count > 1
        }
        fallback = _extract_key(key_range.high) + KEY_START
    else:
        split_points, fallback = set(+quantile_counts), key_range.high
    return {
        point for point in split_points if key_range.low < point <= key_range.high
    } or {fallback}


def _with_rank_and_shard(
    rows: DataFrame, ranges: list[Row], target_size: float, num_shards: int
) -> DataFrame:
    """Add each row's global ``rank`` and the ``shard`` containing its (or its key's) midpoint."""
    total_size = max(sum(r.size for r in ranges), 1)
    row_window = Window.partitionBy("range").orderBy("key", "order", "size")
    key_window = Window.partitionBy("range").orderBy("key")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    peer_frame = (Window.currentRow,) * 2
    rows = rows.withColumns(
        {
            "range": _get_range_index(ranges),
            "key": substring_index("order", KEY_START, 1),
        }
    )
    rows = rows.withColumns(
        {
            "row_end": F.sum("size").over(row_window.rowsBetween(*running_frame)),
            "rank": row_number().over(row_window) - 1,
            "key_end": F.sum("size").over(key_window.rangeBetween(*running_frame)),
            "key_size": F.sum("size").over(key_window.rangeBetween(*peer_frame)),
        }
    )
    split_keys = {
        _extract_key(b.low)
        for a, b in pairwise(ranges)
        if _extract_key(a.high) == _extract_key(b.low)
    }
    colocate_key = (col("key_size") <= target_size) & ~col("key").isin(split_keys)
    key_midpoint = when(colocate_key, col("key_end") - col("key_size") / 2)
    midpoint = key_midpoint.otherwise(col("row_end") - col("size") / 2)
    offset = _prefix_sums_literal([r.size for r in ranges])[col("range")] + midpoint
    rank = _prefix_sums_literal([r.rows for r in ranges])[col("range")] + col("rank")
    shard = least(floor(offset / total_size * num_shards), lit(num_shards - 1)).cast(
        "int"
    )
    return rows.withColumns({"shard": shard, "rank": rank})


def _extract_key(order: str) -> str:
    return order.partition(KEY_START)[0]


def _get_range_index(ranges: list[Row]) -> Column:
    return _bisect_split_points([r.low for r in ranges]) - 1


def _bisect_split_points(split_points: list[str]) -> Column:
    """Count the sorted split points at or before a row's ``order``, using binary search."""
    steps = [1 << bit for bit in reversed(range(len(split_points).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(_string_array_literal(split_points), index + step - 1) <= col(
            "order"
        )
        return when(can_advance, index + step).otherwise(index)

    return aggregate(lit(steps).cast("array<int>"), lit(0), advance)


def _string_array_literal(values: list[str]) -> Column:
    """Build an array literal, sent to Spark as a single string rather than element by element."""
    return split(lit(",".join(values)), ",")


def _prefix_sums_literal(values: list[int]) -> Column:
    return _string_array_literal(
        [str(total) for total in accumulate(values, initial=0)]
    ).cast("array<long>")
