"""Gaps and islands: find maximal runs of ticks within time blocks, then merge across blocks.

The input holds spans from ``start_time`` to ``end_time``, which may touch but do not overlap.
A span continues a run if it starts at most ``max_step`` ticks after the previous one ended.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lag, lead, when

from wakeline.functions.ticks import tick_to_block


def with_tick_spans(rows: DataFrame) -> DataFrame:
    """Treat each row's ``timestamp`` as a span of one tick."""
    return rows.withColumns(
        {"start_time": col("timestamp"), "end_time": col("timestamp")}
    )


@dataclass(frozen=True)
class RunSpec:
    """The grouping keys, aggregates and maximum gap that define a run.

    ``measures`` maps input columns to aggregates that can be applied in stages, like min or sum.
    """

    keys: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    max_step: int = 1

    def find(self, spans: DataFrame) -> DataFrame:
        """Return one row per run with the keys, ``start_time``, ``end_time`` and measures."""
        return self.stitch(self.pieces(spans))

    def pieces(self, spans: DataFrame) -> DataFrame:
        """Find partial runs per block. Only those flagged ``at_edge`` can continue in another."""
        return self._merge(spans.withColumn("block", tick_to_block("end_time")))

    def stitch(self, partial_runs: DataFrame) -> DataFrame:
        """Merge partial runs across blocks. Each key sends at most two per block to one task."""
        regrouped = partial_runs.withColumn(
            "block", when(~col("at_edge"), col("block"))
        )
        return self._merge(regrouped).drop("block", "at_edge")

    def _merge(self, spans: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys, "block").orderBy("end_time")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_gaps = spans.select(
            "*",
            (col("start_time") - lag("end_time").over(window)).alias("pause"),
            lead("start_time").over(window).isNull().alias("is_last"),
        )
        return (
            with_gaps.withColumn(
                "run", count_if(col("pause") > self.max_step).over(running_window)
            )
            .groupBy(*self.keys, "block", "run")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                *[
                    agg_func(name).alias(name)
                    for name, agg_func in self.measures.items()
                ],
                bool_or(col("pause").isNull() | col("is_last")).alias("at_edge"),
            )
            .drop("run")
        )
