"""Line numbering, validation and load metrics shared by all three CSV file types.

A validated line has ``file_name``, ``line_no``, its ``raw`` text, its typed fields and a rejection
``reason``, which is null if the line is accepted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, when, zeroifnull

from wakeline.functions.csv_fields import split_fields, unquote
from wakeline.functions.nulls import any_null
from wakeline.sources.recording import BYTE_ORDER_MARK, CHUNK_KEY, Lines
from wakeline.sources.tables import Table

LINE_KEY = ["file_name", "line_no"]
REJECTED_LINES = Table(
    "rejected_lines",
    "file_name string, line_no bigint, raw string, reason string",
    tuple(LINE_KEY),
)
LOAD_REPORT = Table(
    "load_report",
    "file_name string, status string, line_count bigint, accepted bigint, rejected bigint",
    key=("file_name",),
)
FILE_ERRORS = Table(
    "file_errors",
    "file_name string, robot_id bigint, error_kind string, message string",
    key=("file_name",),
)

HEADER = "header"


def chunk_window() -> WindowSpec:
    """Return a window partitioned by file chunk and ordered by position in the file."""
    return Window.partitionBy(*CHUNK_KEY).orderBy("position")


def line_ranges(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's ``count`` with per-file running totals ``lines_before`` and ``lines_through``."""
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("chunk")
    )
    ranges = {
        "lines_before": running_total - col("count"),
        "lines_through": running_total,
    }
    return chunks.withColumns(ranges).drop("count")


def with_line_numbers(lines: Lines) -> DataFrame:
    """Return the lines of all readable files with a ``line_no`` column."""
    chunks = line_ranges(lines.chunks.select(*CHUNK_KEY, "count"))
    return with_file_row_number(lines.rows, "line_no", chunks)


def with_file_row_number(
    lines: DataFrame, output_col: str, chunks: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based row number within each file. Large files are numbered chunk by chunk.

    If ``chunks`` (the output of ``line_ranges``) is given, only lines in those chunks are kept, and
    any extra chunk columns are carried over.
    """
    chunks = line_ranges(lines.groupBy(CHUNK_KEY).count()) if chunks is None else chunks
    joined = lines.join(chunks, CHUNK_KEY)
    row_number = col("lines_before") + F.row_number().over(chunk_window())
    return joined.withColumn(output_col, row_number).drop(
        "lines_before", "lines_through"
    )


def validate_lines(
    lines: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse each line's fields by position and record the first failed check as its ``reason``."""
    line = col("raw_line")
    bom_len = ((col("line_no") == 1) & line.startswith(BYTE_ORDER_MARK)).cast("int")
    cr_len = line.endswith("\r").cast("int")
    cleaned = lines.withColumn(
        "raw", line.substr(bom_len + 1, length(line) - bom_len - cr_len)
    )

    raw_fields = {
        name: unquote(col("fields")[index]) for index, name in enumerate(parsers)
    }
    parsed_fields = {name: parse(col(name)) for name, parse in parsers.items()}
    reason = (
        when(col("raw") == "", "empty")
        .when(isnull("fields"), "field_count")
        .when(any_null(*parsers), "conversion")
    )
    return (
        cleaned.withColumn("fields", split_fields(col("raw"), len(parsers)))
        .withColumns(raw_fields)
        .withColumns(parsed_fields)
        .withColumn("reason", reason)
        .drop("raw_line", "fields")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated.filter(isnull("reason"))


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, excluding headers."""
    return validated.filter(col("reason") != HEADER).select(*REJECTED_LINES.columns)


def line_counts(validated: DataFrame) -> DataFrame:
    """Count total, accepted and rejected lines per file."""
    return validated.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(isnull("reason")).alias("accepted"),
        count_if(col("reason") != HEADER).alias("rejected"),
    )


def summarize_files(counts: DataFrame) -> DataFrame:
    """Sum line counts per file. A listed file with no lines gets the status ``missing``."""
    totals = counts.groupBy("file_name").agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("line_count", "accepted", "rejected")
        ]
    )
    status = when(col("line_count") > 0, "loaded").otherwise("missing")
    return totals.withColumn("status", status).select(*LOAD_REPORT.columns)
