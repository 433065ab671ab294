"""Ingestion of the interval list: a header followed by lines of start tick, end tick and label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wakeline.functions.csv_fields import to_integer, to_text
from wakeline.ingest.lines import (
    HEADER,
    filter_accepted,
    validate_lines,
    with_file_row_number,
    with_line_numbers,
)
from wakeline.plans.scratch import checkpoint
from wakeline.sources.recording import Lines
from wakeline.sources.tables import TARGET_INTERVALS


def validate_interval_lines(lines: Lines) -> DataFrame:
    """Validate each line and checkpoint the result. Line 1 is always treated as the header."""
    field_parsers = {
        "start_time": to_integer,
        "end_time": to_integer,
        "event_type": to_text,
    }
    validated_df = validate_lines(with_line_numbers(lines), field_parsers)
    reason = when(col("line_no") == 1, HEADER).otherwise(col("reason"))
    return checkpoint(validated_df.withColumn("reason", reason))


def interval_rows(checked: DataFrame) -> DataFrame:
    """Return the accepted intervals, numbered in file order, keeping duplicate and reversed ones."""
    return with_file_row_number(filter_accepted(checked), "interval_id").select(
        *TARGET_INTERVALS.columns
    )
