"""Queries that validate radio reports and merge them into the stored samples.

Queries that modify samples run on a branch of the data folder, leaving the original unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.ingest import reports, samples
from wakeline.jobs.results import open_output_store
from wakeline.jobs.speed_table import add_late_reports
from wakeline.queries.inputs import InputTables
from wakeline.sources.tables import (
    CORE_TABLES,
    SAMPLE_COLUMNS,
    SAMPLE_KEY,
    TRAJECTORIES,
)


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid report per robot and tick, numbered in the order received."""
    return reports.get_accepted_reports(InputTables(spark, data_dir).reports)


def quarantine_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine duplicate reports and reports with missing or non-finite values."""
    rejected_df = reports.get_rejected_reports(InputTables(spark, data_dir).reports)
    return open_output_store(spark, output).replace(
        reports.REJECTED_REPORTS, rejected_df
    )


def append_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append reports for ticks with no sample, continuing the ID sequence; return the new rows."""
    inputs = InputTables(spark, data_dir)
    store = open_output_store(spark, output)
    store.branch_from(inputs.store, TRAJECTORIES)
    return samples.append_reports(store, inputs.reports)


def upsert_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest reports into the samples, and return every sample with its outcome."""
    inputs = InputTables(spark, data_dir)
    store = open_output_store(spark, output)
    store.branch_from(inputs.store, TRAJECTORIES)
    outcomes_df = samples.upsert_reports(store, inputs.reports).select(
        *SAMPLE_KEY, "outcome"
    )
    merged_df = store.read(TRAJECTORIES).select(*SAMPLE_COLUMNS)
    return merged_df.join(outcomes_df, list(SAMPLE_KEY), "left").fillna(
        {"outcome": "unchanged"}
    )


def update_interval_speeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored speed table with late-arriving reports, and return the affected speeds."""
    inputs = InputTables(spark, data_dir)
    store = open_output_store(spark, output)
    store.branch_from(inputs.store, *CORE_TABLES)
    return add_late_reports(store, inputs.reports)
