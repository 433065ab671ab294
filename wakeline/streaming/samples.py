"""Streaming ingestion of track files and radio reports into sample tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from wakeline.ingest.incremental import store_new_lines
from wakeline.ingest.reports import get_earliest_reports, report_rejection_reason
from wakeline.plans.blocks import rows_in_blocks, get_distinct_blocks
from wakeline.plans.scratch import checkpoint
from wakeline.sources.recording import Lines, with_line_position
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    TIMESTAMP_ORDER,
    POSITION_REPORTS,
    SAMPLE_KEY,
    SAMPLE_SCHEMA,
    Table,
)
from wakeline.streaming.sink import StoreSink

COUNTED_REPORTS = Table(
    "counted_reports", f"report_id bigint, {SAMPLE_SCHEMA}", SAMPLE_KEY, TIMESTAMP_ORDER
)
INVALID_REPORTS = Table(
    "invalid_reports", f"{POSITION_REPORTS.schema}, reason string", key=("report_id",)
)


def start_track_ingest_stream(lines: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Append each incoming track file to ``trajectories`` and quarantine its invalid lines."""

    def process_batch(batch: DataFrame) -> None:
        # Spark can number the lines of a text scan within a batch, but not on a stream.
        numbered_lines = (
            batch if "position" in batch.columns else with_line_position(batch)
        )
        store_new_lines(sink.store, Lines.whole(numbered_lines))

    return sink.start("track_files", lines, process_batch)


def start_report_ingest_stream(reports: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Upsert valid reports into ``counted_reports``; quarantine the rest in ``invalid_reports``."""

    def process_batch(batch: DataFrame) -> None:
        invalid_reports = batch.withColumn("reason", report_rejection_reason()).filter(
            isnotnull("reason")
        )
        sink.store.upsert(INVALID_REPORTS, invalid_reports.distinct())
        upsert_first_reports(sink.store, COUNTED_REPORTS, batch)

    return sink.start("reports", reports, process_batch)


def upsert_first_reports(store: Store, table: Table, batch: DataFrame) -> DataFrame:
    """Upsert the valid report with the lowest id per robot and tick, even if read out of order.

    Returns the reports that were inserted or updated.
    """
    updates = get_earliest_reports(batch)
    if store.has(table):
        updates = checkpoint(updates)
        existing_reports = rows_in_blocks(
            store.reader(table), get_distinct_blocks(updates, "robot_id")
        )
        existing_ids = existing_reports.select(
            *SAMPLE_KEY, col("report_id").alias("rival_id")
        )
        updates = updates.join(existing_ids, list(SAMPLE_KEY), "left").filter(
            isnull("rival_id") | (col("report_id") < col("rival_id"))
        )
    return store.upsert(table, updates)
