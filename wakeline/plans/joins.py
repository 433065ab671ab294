"""Join strategies for inputs whose size or skew the planner cannot estimate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

# Assumes narrow rows of a few numeric columns, totalling tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
NARROW_ROW_BYTES = 64
# Salt buckets per hot key: one for each bit of a long, so the set in use fits in a bitmask.
NUM_SALT_BUCKETS = 64
# Maximum number of rows in a broadcast Bloom filter, each holding one 64-bit word.
FILTER_WORDS = MAX_BROADCAST_ROWS


def fits_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` fixed-width rows are within the broadcast limit."""
    return row_count <= MAX_BROADCAST_ROWS


def estimate_narrow_row_count(rows: DataFrame, text: str) -> int:
    """Estimate the size of a table with a text column as a number of fixed-width rows."""
    extra_rows = floor(zeroifnull(octet_length(text)) / NARROW_ROW_BYTES)
    return rows.agg(F.sum(1 + extra_rows)).first()[0] or 0


def with_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit, otherwise a sort-merge hint."""
    return broadcast(rows) if fits_broadcast(row_count) else rows.hint("merge")


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may occur in ``lookup``, without shuffling ``rows``.

    ``lookup`` may be too large to broadcast, so only a Bloom filter is sent, in which each key
    sets four bits of one word. No match is dropped; false positives grow with the number of keys.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright("key_hash", 24), lit(FILTER_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((key_hash >> {n}) & 63))" for n in (0, 6, 12, 18)
        )
    )
    bloom_filter = (
        lookup.withColumn("key_hash", key_hash)
        .groupBy(word_index.alias("filter_word"))
        .agg(bit_or(mask).alias("filter_bits"))
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    hashed = rows.withColumn("key_hash", key_hash)
    return hashed.join(broadcast(bloom_filter), might_contain, "semi").drop("key_hash")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    lookup_row_count: int | None = None,
) -> DataFrame:
    """Join on a salted key so that skewed keys are spread evenly across tasks.

    There is one salt bucket per shuffle partition, each with part of ``rows`` and all of ``lookup``.
    If ``lookup_row_count`` is within the limit, ``lookup`` is broadcast instead to avoid a shuffle.
    """
    can_broadcast = lookup_row_count is not None and fits_broadcast(lookup_row_count)
    num_buckets = (
        1
        if can_broadcast
        else int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = rows.withColumn("lane", pmod(F.hash(*rows.columns), lit(num_buckets)))
    replicated = lookup.withColumn(
        "lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    replicated = broadcast(replicated) if can_broadcast else replicated.hint("merge")
    return salted.join(replicated, [*keys, "lane"]).drop("lane")


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Inner- or left-join possibly skewed rows to a lookup table with few rows per key.

    ``lookup`` is broadcast if its row count, ``table_rows``, is within the limit. Otherwise ``rows``
    is salted by the ``salt_by`` column and read twice. Lookup rows are then replicated only to the
    salt buckets their key uses, which avoids needless copies for rare keys.
    """
    if table_rows is not None and fits_broadcast(table_rows):
        return rows.join(broadcast(lookup), list(keys), how)
    salted = _with_salt(rows, salt_by)
    matched_lookup = salted.groupBy(*keys).agg(_salt_bitmask()).join(lookup, list(keys))
    return _join_on_salt(salted, matched_lookup, keys, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Groups that fail ``having`` are dropped. ``rows`` is read twice.
    """
    salted = _with_salt(rows, salt_by)
    groups = salted.groupBy(*keys).agg(*aggregates, _salt_bitmask())
    return _join_on_salt(
        salted, groups if having is None else groups.filter(having), keys, "inner"
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("key_lane", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)))


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, key_lane))").alias("key_lanes")


def _join_on_salt(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salts = when(bit_count("key_lanes") == 1, array(length(F.bin("key_lanes")) - 1))
    all_salts = sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))
    salts = salts.otherwise(
        F.filter(all_salts, lambda salt: bit_get("key_lanes", salt) == 1)
    )
    replicated = groups.withColumn("key_lane", explode(salts)).drop("key_lanes")
    return salted.join(replicated, [*keys, "key_lane"], how).drop("key_lane")
