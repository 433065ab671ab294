"""A materialized table of interval speeds, updated incrementally for late and corrected samples.

Partial path aggregates are stored alongside the speeds, per block and per leg (64 blocks, about
three days). An update recomputes only the affected blocks, re-aggregates their legs, and merges the
legs of the affected rows, so its cost does not depend on the number of samples in a track.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, shiftleft, shiftright

from wakeline.functions.speed import SLOW_CM_PER_SEC, slow_flag
from wakeline.ingest.samples import append_reports
from wakeline.operators.intervals import build_interval_index
from wakeline.operators.paths import (
    coarsen_partial_paths,
    merge_partial_paths,
    compute_partial_paths,
)
from wakeline.operators.register import select_robot_names
from wakeline.plans.blocks import (
    Reader,
    rows_in_blocks,
    read_robot_rows,
    get_distinct_blocks,
)
from wakeline.plans.scratch import checkpoint
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    CORE_TABLES,
    ROBOTS,
    TARGET_INTERVALS,
    TRAJECTORIES,
    Table,
)

PATH_PIECES = Table(
    "path_pieces",
    "interval_id bigint, robot_id bigint, block bigint, samples bigint, distance double,"
    " first_time bigint, last_time bigint,"
    " first_x double, first_y double, last_x double, last_y double",
    key=("robot_id", "block"),
    order=("robot_id", "block"),
)
PATH_LEGS = replace(PATH_PIECES, name="path_legs")
LEG_BITS = 6
CURRENT_SPEEDS = Table(
    "current_speeds",
    "interval_id bigint, robot_id bigint, robot_name string, samples bigint, avg_speed double,"
    " is_slower string",
    key=("interval_id", "robot_id"),
)
SPEED_KEY = list(CURRENT_SPEEDS.key)


@dataclass(frozen=True)
class SpeedTable:
    """One row per interval and registered robot with a sample in it.

    Build it again if the intervals, the register or the slow limit change.
    """

    store: Store
    robots: DataFrame
    intervals: DataFrame
    slow_below: float = SLOW_CM_PER_SEC

    def build(self, samples: DataFrame) -> None:
        """Rebuild the full table and its partial aggregates."""
        with self.store.transaction():
            partial_paths = self.store.replace(
                PATH_PIECES, compute_partial_paths(samples, self.intervals)
            )
            legs = self.store.replace(
                PATH_LEGS, coarsen_partial_paths(partial_paths, LEG_BITS)
            )
            self.store.replace(CURRENT_SPEEDS, self._speeds(legs))

    def update(self, sample_reader: Reader, changes: DataFrame) -> DataFrame:
        """Update the table from ``sample_reader`` for the new or corrected samples in ``changes``.

        Returns the affected rows, each with its ``new_samples`` count.
        """
        counts = (
            build_interval_index(self.intervals)
            .join(changes)
            .groupBy(SPEED_KEY)
            .count()
        )
        affected = checkpoint(counts.withColumnRenamed("count", "new_samples"))
        blocks = checkpoint(get_distinct_blocks(changes, "robot_id"))
        store = self.store
        recomputed = compute_partial_paths(
            rows_in_blocks(sample_reader, blocks), self.intervals
        )
        with store.transaction():
            store.upsert(PATH_PIECES, recomputed)
            if store.has(PATH_LEGS):
                partial_paths = read_robot_rows(
                    store.reader(PATH_PIECES), _expand_to_full_legs(blocks)
                )
            else:
                partial_paths = store.read(PATH_PIECES)
            store.upsert(PATH_LEGS, coarsen_partial_paths(partial_paths, LEG_BITS))
            legs = read_robot_rows(store.reader(PATH_LEGS), affected.select(SPEED_KEY))
            return store.upsert(CURRENT_SPEEDS, self._speeds(legs)).join(
                affected, SPEED_KEY
            )

    def _speeds(self, partial_paths: DataFrame) -> DataFrame:
        speeds = merge_partial_paths(partial_paths).join(
            select_robot_names(self.robots), "robot_id"
        )
        return speeds.withColumn(
            "is_slower", slow_flag(col("avg_speed"), self.slow_below)
        )


def add_late_reports(
    store: Store, reports: DataFrame, slow_below: float = SLOW_CM_PER_SEC
) -> DataFrame:
    """Append reports to the store's samples and update its speeds in the same commit.

    The speed table is rebuilt first if it is missing or other jobs have changed its source tables.
    Returns each affected row with its old and new speed.
    """
    speed_table = SpeedTable(
        store, *store.read_all(ROBOTS, TARGET_INTERVALS), slow_below
    )
    get_fingerprint = partial(store.fingerprint, *CORE_TABLES, settings=slow_below)
    with store.transaction():
        if store.mark(CURRENT_SPEEDS.name) != get_fingerprint():
            speed_table.build(store.read(TRAJECTORIES))
        old_speeds = store.read(CURRENT_SPEEDS).selectExpr(
            *SPEED_KEY, "avg_speed AS old_speed"
        )
        new_samples = append_reports(store, reports)
        new_speeds = speed_table.update(store.reader(TRAJECTORIES), new_samples)
        store.set_mark(CURRENT_SPEEDS.name, get_fingerprint())
    return new_speeds.join(old_speeds, SPEED_KEY, "left").select(
        *SPEED_KEY,
        "new_samples",
        "old_speed",
        col("avg_speed").alias("new_speed"),
        "is_slower"
    )


def _expand_to_full_legs(blocks: DataFrame) -> DataFrame:
    first_block = shiftleft(shiftright("block", LEG_BITS), LEG_BITS)
    legs = blocks.withColumn("block", first_block).distinct()
    return legs.withColumn(
        "block", explode(sequence("block", col("block") + 2**LEG_BITS - 1))
    )
