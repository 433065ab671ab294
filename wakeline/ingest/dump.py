"""Restore the core tables from a dump that has no constraints enforced.

Rows are validated in write order. A rejected row does not reserve its keys, so trajectories need
the same deduplication as the robot list: two keys that must each stay unique.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    to_json,
    when,
    zeroifnull,
)

from wakeline.functions.nulls import any_null
from wakeline.ingest.reports import report_rejection_reason
from wakeline.ingest.robots import first_claims
from wakeline.ingest.tracks import TRACK_PROGRESS
from wakeline.plans.concurrency import run_concurrently
from wakeline.plans.numbering import with_row_number
from wakeline.plans.scratch import checkpoint, temporary_spools
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    ROBOTS,
    SAMPLE_KEY,
    TARGET_INTERVALS,
    TRAJECTORIES,
    Table,
)

DUMP_TABLES = {
    ROBOTS: Table("dump_robots", f"row_id bigint, {ROBOTS.schema}"),
    TRAJECTORIES: Table("dump_trajectories", f"row_id bigint, {TRAJECTORIES.schema}"),
    TARGET_INTERVALS: Table(
        "dump_intervals", f"row_id bigint, {TARGET_INTERVALS.schema}"
    ),
}
REJECTED_ROWS = Table(
    "rejected_rows", "table_name string, row_id bigint, reason string, content string"
)
STORED = "stored"
# If new ids would overflow bigint, allocate them from an unused range of 2**40 ids.
STRETCH_BITS = 40


@temporary_spools()
def restore_dump(store: Store, dump: Store) -> DataFrame:
    """Replace the core tables and ``rejected_rows`` in one commit; return each row's outcome.

    Accepted rows are stored unchanged, except that null ids are replaced with unused ids.
    """
    validators = {
        ROBOTS: _validate_robots,
        TRAJECTORIES: _validate_samples,
        TARGET_INTERVALS: _validate_intervals,
    }

    def restore_table(table: Table) -> DataFrame:
        rows = dump.read(DUMP_TABLES[table])
        validated = checkpoint(validators[table](rows))
        accepted = validated.filter(isnull("reason")).withColumn(
            table.columns[0], col("given_id")
        )
        store.replace(table, accepted)
        content = to_json(struct(*table.columns)).alias("content")
        return validated.select(
            lit(table.name).alias("table_name"), "row_id", "reason", content
        )

    with store.transaction():
        outcomes = reduce(
            DataFrame.union,
            run_concurrently(store.spark, restore_table, list(DUMP_TABLES)).values(),
        )
        store.replace(REJECTED_ROWS, outcomes.filter(isnotnull("reason")))
        if store.has(TRACK_PROGRESS):
            store.replace(TRACK_PROGRESS, store.read(TRACK_PROGRESS).limit(0))
    return outcomes.select(
        "table_name", "row_id", coalesce("reason", lit(STORED)).alias("outcome")
    )


def _validate_robots(rows: DataFrame) -> DataFrame:
    validation_error = when(any_null(*ROBOTS.columns), "missing")
    rows = rows.withColumn("given_id", col("robot_id"))
    return _validate_rows(
        rows,
        validation_error,
        lambda valid: _deduplicate_on_both_keys(valid, col("name")),
    )


def _validate_samples(rows: DataFrame) -> DataFrame:
    rows = _with_assigned_id(rows, "trajectory_id")
    sample_key = concat_ws(" ", *SAMPLE_KEY)
    return _validate_rows(
        rows,
        report_rejection_reason(),
        lambda valid: _deduplicate_on_both_keys(valid, sample_key),
    )


def _validate_intervals(rows: DataFrame) -> DataFrame:
    validation_error = when(any_null("start_time", "end_time"), "missing")
    first_row_id = F.min("row_id").alias("row_id")
    rows = _with_assigned_id(rows, "interval_id")
    return _validate_rows(
        rows,
        validation_error,
        lambda valid: valid.groupBy("given_id").agg(first_row_id),
    )


def _validate_rows(
    rows: DataFrame,
    validation_error: Column,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    accepted_ids = deduplicate(rows.filter(validation_error.isNull())).select(
        "row_id", lit(True).alias("won")
    )
    reason = coalesce(validation_error, when(isnull("won"), "duplicate"))
    return rows.join(accepted_ids, "row_id", "left").withColumn("reason", reason)


def _deduplicate_on_both_keys(rows: DataFrame, second_key: Column) -> DataFrame:
    row_keys = rows.select("row_id", "given_id", second_key).toDF(
        "line_no", "robot_id", "name"
    )
    return first_claims(row_keys).withColumnRenamed("line_no", "row_id")


def _with_assigned_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Add ``given_id``: the row's existing id, or a new unused id if that is null."""
    source_id = col(id_column)
    id_offset, null_count = rows.agg(
        zeroifnull(F.max(source_id)), count_if(source_id.isNull())
    ).first()
    if id_offset + null_count >= 1 << 63:
        id_ranges = rows.sparkSession.range(1 << (63 - STRETCH_BITS))
        unused_ranges = id_ranges.subtract(
            rows.select(shiftright(source_id, STRETCH_BITS))
        )
        id_offset = unused_ranges.agg(F.min("id")).first()[0] << STRETCH_BITS
    rows_with_id = rows.filter(source_id.isNotNull()).withColumn("given_id", source_id)
    if not null_count:
        return rows_with_id
    numbered = with_row_number(rows.filter(source_id.isNull()), ["row_id"], "given_id")
    return rows_with_id.unionByName(
        numbered.withColumn("given_id", col("given_id") + id_offset)
    )
