"""Radio report validation: no null fields, finite coordinates and one position per robot and tick.

Deduplication uses aggregation rather than a ranking window, so even a heavily duplicated report is
reduced before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when, zeroifnull

from wakeline.functions.geometry import is_finite
from wakeline.functions.nulls import any_null
from wakeline.plans.numbering import with_row_number
from wakeline.sources.tables import SAMPLE_COLUMNS, SAMPLE_KEY, Table

REJECTED_REPORTS = Table(
    "rejected_reports",
    "report_id bigint, robot_id bigint, timestamp bigint, reason string, refused_rows bigint",
)


def report_rejection_reason() -> Column:
    """Return the rejection reason, ``missing`` or ``not_finite``, or null for a valid report."""
    has_finite_coords = is_finite(col("x_coord")) & is_finite(col("y_coord"))
    return when(any_null(*SAMPLE_COLUMNS), "missing").when(
        ~has_finite_coords, "not_finite"
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that pass validation."""
    return reports.filter(report_rejection_reason().isNull())


def get_earliest_reports(reports: DataFrame) -> DataFrame:
    """Return the valid report with the lowest ``report_id`` for each robot and tick."""
    return _deduplicate_reports(reports, min_by)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the valid report with the highest ``report_id`` for each robot and tick."""
    return _deduplicate_reports(reports, max_by)


def get_accepted_reports(reports: DataFrame) -> DataFrame:
    """Return the earliest valid reports with a 1-based ``trajectory_id`` in arrival order."""
    return with_row_number(
        get_earliest_reports(reports), ["report_id"], "trajectory_id"
    )


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the rejection reason and rejected row count of each invalid or duplicate report."""
    reason = coalesce(report_rejection_reason(), lit("duplicate")).alias("reason")
    row_counts = reports.groupBy("report_id", *SAMPLE_KEY, reason).count()
    accepted = get_earliest_reports(reports).select("report_id", lit(1).alias("kept"))
    return (
        row_counts.join(accepted, "report_id", "left")
        .withColumn("refused_rows", col("count") - zeroifnull("kept"))
        .filter(col("refused_rows") > 0)
        .select(*REJECTED_REPORTS.columns)
    )


def _deduplicate_reports(
    reports: DataFrame, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    agg_exprs = [
        agg_func(name, "report_id").alias(name)
        for name in ("report_id", "x_coord", "y_coord")
    ]
    deduplicated = filter_valid_reports(reports).groupBy(*SAMPLE_KEY).agg(*agg_exprs)
    return deduplicated.select("report_id", *SAMPLE_COLUMNS)
