"""Appends and upserts to the trajectories table that keep its ids and keys unique."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from wakeline.ingest.reports import get_earliest_reports, get_latest_reports
from wakeline.plans.blocks import rows_in_blocks, get_distinct_blocks
from wakeline.plans.joins import with_join_hint
from wakeline.plans.numbering import with_row_number
from wakeline.plans.scratch import checkpoint, spool, temporary_spools
from wakeline.sources.store import Store
from wakeline.sources.tables import SAMPLE_COLUMNS, SAMPLE_KEY, TRAJECTORIES

# Key of the id high-water mark. It shares the table's name, so it is invalidated with the table.
LAST_ID_KEY = TRAJECTORIES.name


def last_trajectory_id(store: Store) -> int:
    """Return the highest id in use, or 0. It is cached after the first append to avoid a scan."""
    cached_id = store.mark(LAST_ID_KEY)
    return (
        _max_id(store.read_or_empty(TRAJECTORIES), 0)
        if cached_id is None
        else cached_id
    )


class AppendResult(NamedTuple):
    """The appended samples, and the (robot, tick) keys rejected because they already existed."""

    added: DataFrame
    refused_keys: DataFrame


def append_samples(
    store: Store, candidates: DataFrame, order_by: Sequence[str]
) -> AppendResult:
    """Append candidates with a new (robot, tick) key, assigning the next ids in the given order.

    Candidate keys must be unique. ``candidates`` is read several times, so spool it first.
    """
    join_keys = list(SAMPLE_KEY)
    last_id = last_trajectory_id(store)
    existing_keys = candidates.select(join_keys).limit(0)
    if store.has(TRAJECTORIES):
        stored = _read_overlapping_samples(store, candidates)
        existing_keys = checkpoint(
            candidates.select(join_keys).join(stored, join_keys, "left_semi")
        )
        existing_keys = with_join_hint(existing_keys, existing_keys.count())
    required_cols = dict.fromkeys([*order_by, *SAMPLE_COLUMNS])
    new_samples = candidates.select(*required_cols).join(
        existing_keys, join_keys, "left_anti"
    )
    numbered = _offset_ids(
        with_row_number(new_samples, order_by, "trajectory_id"), last_id
    )
    with store.transaction():
        stored = store.append(TRAJECTORIES, numbered)
        store.set_mark(LAST_ID_KEY, _max_id(stored, last_id))
    return AppendResult(stored, existing_keys)


@temporary_spools()
def append_reports(store: Store, reports: DataFrame) -> DataFrame:
    """Append the earliest valid report for each robot and tick that has no sample yet.

    Existing rows are never overwritten, so the operation is idempotent. Returns the appended rows.
    """
    return append_samples(
        store, spool(get_earliest_reports(reports)), ["report_id"]
    ).added


@temporary_spools()
def upsert_reports(store: Store, reports: DataFrame) -> DataFrame:
    """Upsert the position from the latest valid report for each robot and tick.

    Updated samples keep their id. Only changed rows are written; they are returned with an
    ``outcome`` of ``inserted`` or ``updated``.
    """
    candidates = spool(get_latest_reports(reports))
    stored = _read_overlapping_samples(store, candidates).withColumnsRenamed(
        {"x_coord": "stored_x", "y_coord": "stored_y"}
    )
    position_changed = (col("x_coord") != col("stored_x")) | (
        col("y_coord") != col("stored_y")
    )
    outcome = when(isnull("trajectory_id"), "inserted").when(
        position_changed, "updated"
    )
    changes = checkpoint(
        candidates.join(stored, list(SAMPLE_KEY), "left")
        .select("trajectory_id", "report_id", *SAMPLE_COLUMNS, outcome.alias("outcome"))
        .filter(isnotnull("outcome"))
    )

    last_id = last_trajectory_id(store)
    inserts = changes.filter(isnull("trajectory_id")).drop("trajectory_id")
    numbered = _offset_ids(
        with_row_number(inserts, ["report_id"], "trajectory_id"), last_id
    )
    updates = changes.filter(isnotnull("trajectory_id"))
    with store.transaction():
        store.upsert(TRAJECTORIES, updates.unionByName(numbered))
        store.set_mark(LAST_ID_KEY, last_id + inserts.count())
    return changes.select(*SAMPLE_COLUMNS, "outcome")


def _read_overlapping_samples(store: Store, candidates: DataFrame) -> DataFrame:
    """Read only the blocks of the table whose keys could conflict with the candidates."""
    return rows_in_blocks(
        store.reader(TRAJECTORIES), get_distinct_blocks(candidates, "robot_id")
    )


def _offset_ids(samples: DataFrame, last_id: int) -> DataFrame:
    return samples.withColumn("trajectory_id", col("trajectory_id") + last_id)


def _max_id(samples: DataFrame, default: int) -> int:
    return samples.agg(coalesce(F.max("trajectory_id"), lit(default))).first()[0]
