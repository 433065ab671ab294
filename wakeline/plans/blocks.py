"""Block-partitioned windows over time series of any length.

A window partitioned only by robot would sort an entire track in one task. Instead, each window
partition covers one time block, padded with copies of the few rows it needs from other blocks:

    padded = with_margin(samples, before=1)
    steps = padded.withColumn("prev_x", F.lag("x_coord").over(block_window("robot_id")))
    result = drop_padding(steps)
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, lag, lead, max_by, min_by, sequence

from wakeline.functions.ticks import BLOCK_TICKS, tick_to_block
from wakeline.plans.joins import with_join_hint
from wakeline.plans.ranges import Spans, in_spans, compute_column_spans

DATA_SKIPPING_COLUMNS = ("robot_id", "block")

# Reads a table's rows within the given spans. May also return rows outside them.
Reader = Callable[[Spans], DataFrame]


def block_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ``block``, ordered by timestamp."""
    return Window.partitionBy(*keys, "block").orderBy("timestamp")


def with_margin(df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Add ``block`` and pad each block with rows up to ``before``/``after`` ticks outside it."""
    offset = col("timestamp").bitwiseAND(BLOCK_TICKS - 1)
    first_block = tick_to_block() + tick_to_block(offset - after)
    last_block = tick_to_block() + tick_to_block(offset + before)
    return df.withColumn("block", explode(sequence(first_block, last_block)))


def with_boundary_rows(
    df: DataFrame, keys: Sequence[str], previous: bool = True, following: bool = False
) -> DataFrame:
    """Add ``block`` and pad each block with the previous and/or following row of its series.

    That row may be any number of empty blocks away. The lookup uses one boundary row per block,
    which is fewer than a million rows per series for a century of data.
    """
    blocked = df.withColumn("block", tick_to_block())
    value_cols = [name for name in df.columns if name not in keys]
    series_window = Window.partitionBy(*keys).orderBy("block")
    padded = blocked
    for enabled, boundary_agg, shift in (
        (previous, max_by, lead),
        (following, min_by, lag),
    ):
        if enabled:
            boundary_rows = (
                blocked.groupBy(*keys, "block")
                .agg(
                    *[
                        boundary_agg(name, "timestamp").alias(name)
                        for name in value_cols
                    ]
                )
                .withColumn("block", shift("block").over(series_window))
            )
            padded = padded.unionByName(boundary_rows.filter(col("block").isNotNull()))
    return padded


def drop_padding(padded: DataFrame) -> DataFrame:
    """Drop the padding rows so that each original row appears once."""
    return padded.filter(col("block") == tick_to_block())


def get_distinct_blocks(
    df: DataFrame, *keys: str, tick: str = "timestamp"
) -> DataFrame:
    """Return the distinct combinations of ``keys`` and ``block`` number."""
    return df.select(*keys, tick_to_block(tick).alias("block")).distinct()


def rows_in_blocks(
    reader: Reader, blocks: DataFrame, tick: str = "timestamp"
) -> DataFrame:
    """Read the rows that match ``blocks`` on ``block`` and any other key columns it has.

    A few tick and robot id spans are used for file pruning and as a literal filter. This skips the
    rest of the history, including any gap between an old block and a new one.
    """
    spans, count = compute_column_spans(
        blocks, *[name for name in blocks.columns if name in DATA_SKIPPING_COLUMNS]
    )
    spans[tick] = [
        (first * BLOCK_TICKS, (last + 1) * BLOCK_TICKS - 1)
        for first, last in spans.pop("block")
    ]
    df = _read_pruned(reader, spans)
    blocked = df.withColumn("block", tick_to_block(tick))
    return blocked.join(
        with_join_hint(blocks, count), blocks.columns, "left_semi"
    ).select(*df.columns)


def read_robot_rows(reader: Reader, keys: DataFrame) -> DataFrame:
    """Read rows matching ``keys``, with Parquet data skipping on ``robot_id`` and any ``block``."""
    spans, count = compute_column_spans(
        keys, *[name for name in keys.columns if name in DATA_SKIPPING_COLUMNS]
    )
    df = _read_pruned(reader, spans)
    return df.join(with_join_hint(keys, count), keys.columns, "left_semi").select(
        *df.columns
    )


def _read_pruned(reader: Reader, spans: Spans) -> DataFrame:
    df = reader(spans)
    for name, column_spans in spans.items():
        df = df.filter(in_spans(name, column_spans))
    return df
