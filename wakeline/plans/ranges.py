"""Binned range join of ticks to the closed time ranges that contain them, avoiding a cross join."""

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    try_subtract,
)

from wakeline.functions.ticks import MIN_TICK
from wakeline.plans.joins import salted_join

MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64

# Each level's bins are 256 times as wide as those of the level below.
LEVEL_BITS = 8
LEVEL_COUNT = 8

# Limits on the collected summary and the scan filter, independent of the number of ranges.
SUMMARY_ROWS = 1024
MAX_FILTER_SPANS = 16
BUCKETS_PER_LOG_UNIT = 64

# Maps integer column names to the closed spans that cover the values to read.
Spans = dict[str, list[tuple[int, int]]]


class RangeIndex:
    """An index of ``start_time`` to ``end_time`` ranges for lookups by ``timestamp``.

    Each range is assigned to at most 257 time bins, at the finest level that allows it, so a range
    of a billion ticks costs no more than a short one. A tick probes one bin per level in use.
    """

    def __init__(
        self, ranges: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        start = col("start_time")
        end = col("end_time")
        level = col("level")
        bins = (
            ranges.filter(start <= end)
            .withColumn("level", _finest_level(start, end))
            .withColumn(
                "bin", explode(sequence(_time_bin(start, level), _time_bin(end, level)))
            )
        )
        row_bytes = (
            octet_length(struct(*ranges.columns).cast("string")) + ROW_OVERHEAD_BYTES
        )
        summary = (
            bins.groupBy(pmod(F.hash(start, end), lit(SUMMARY_ROWS)))
            .agg(
                array(F.min(start), F.max(end)).alias("span"),
                collect_set(level).alias("levels"),
                F.sum(row_bytes).alias("bytes"),
            )
            .collect()
        )
        self._filed = bins.select(
            *ranges.columns, _bin_join_key(col("bin"), level).alias("slot")
        )
        self._levels = sorted(
            {bin_level for row in summary for bin_level in row.levels}
        ) or [0]
        self._spans = coalesce_spans(row.span for row in summary)
        self._fits_broadcast = sum(row.bytes for row in summary) <= max_broadcast_bytes

    def narrow(self, rows: DataFrame, before: int = 0) -> DataFrame:
        """Drop rows far from every range, using a literal predicate that pushes down to Parquet.

        Rows up to ``before`` ticks earlier than a range are kept. Apply this before any expensive
        step that precedes the join, since Spark cannot push the filter below a window by itself.
        """
        spans = [(max(start - before, MIN_TICK), end) for start, end in self._spans]
        return rows.filter(in_spans("timestamp", spans))

    def join(self, rows: DataFrame) -> DataFrame:
        """Join each input row to every range that contains its tick.

        The bins are broadcast if their estimated size is within the limit. Otherwise both sides
        are shuffled on a salted key, because one wide bin may contain every row.
        """
        tick = col("timestamp")
        join_keys = [
            _bin_join_key(_time_bin(tick, lit(level)), lit(level))
            for level in self._levels
        ]
        probes = self.narrow(rows).withColumn("slot", explode(array(*join_keys)))
        if self._fits_broadcast:
            joined = probes.join(broadcast(self._filed), "slot")
        else:
            joined = salted_join(probes, self._filed, ["slot"])
        return joined.filter("timestamp BETWEEN start_time AND end_time").drop("slot")


def in_spans(column: str, spans: Iterable[tuple[int, int]]) -> Column:
    """Build a Parquet pushdown predicate that matches values in any of a few closed spans."""
    return reduce(or_, [col(column).between(*span) for span in spans], lit(False))


def compute_column_spans(rows: DataFrame, *columns: str) -> tuple[Spans, int]:
    """Return a bounded list of spans covering each integer column's values, and the row count.

    Values are bucketed logarithmically by their distance from the column maximum. This bounds
    the summary size while keeping a few old outliers separate from the bulk of recent ticks.
    """
    *max_values, row_count = rows.agg(*map(F.max, columns), count("*")).first()
    if not row_count:
        return dict.fromkeys(columns, []), 0
    values = rows.select(posexplode(array(*columns)).alias("place", "value")).dropna()
    distance = lit(max_values).cast("array<double>")[col("place")] - col("value")
    bucket = floor(log1p(distance) * BUCKETS_PER_LOG_UNIT)
    summary = (
        values.groupBy("place", bucket).agg(F.min("value"), F.max("value")).collect()
    )
    return {
        name: coalesce_spans(row[2:] for row in summary if row.place == index)
        for index, name in enumerate(columns)
    }, row_count


def coalesce_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    """Merge spans into at most ``MAX_FILTER_SPANS`` covering spans, preserving the widest gaps."""
    ordered = sorted(spans)
    if not ordered:
        return []
    starts = [span[0] for span in ordered]
    max_ends = list(accumulate((s[1] for s in ordered), max))
    gaps = [(end, start) for end, start in zip(max_ends, starts[1:]) if end < start]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_FILTER_SPANS - 1]
    bounds = sorted(
        [starts[0], *(bound for gap in widest_gaps for bound in gap), max_ends[-1]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _time_bin(tick: Column, level: Column) -> Column:
    return call_function("shiftright", tick, level * LEVEL_BITS)


def _bin_join_key(time_bin: Column, level: Column) -> Column:
    """Pack bin and level into one join key. The exact range predicate filters out collisions."""
    return shiftleft(time_bin, 3).bitwiseOR(level)


def _finest_level(start: Column, end: Column) -> Column:
    duration = try_subtract(end, start)
    level = floor((length(F.bin(duration)) - 1) / LEVEL_BITS)
    return coalesce(level, lit(LEVEL_COUNT - 1)).cast("int")
