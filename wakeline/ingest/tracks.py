"""Ingestion of track files: line n of ``t<N>.csv`` holds the x and y of robot N at tick n."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from wakeline.functions.csv_fields import to_real
from wakeline.ingest.lines import (
    filter_accepted,
    validate_lines,
    chunk_window,
    line_ranges,
    with_file_row_number,
)
from wakeline.plans.numbering import with_group_offset
from wakeline.plans.scratch import spool
from wakeline.sources.recording import Lines
from wakeline.sources.tables import Table

TRACK_FILE_PATTERN = r"\At([1-9][0-9]*)\.csv\z"
FIELD_PARSERS = {"x_coord": to_real, "y_coord": to_real}

# open_line is an unterminated last line (no line feed). open_reason is null if it was accepted.
TRACK_PROGRESS = Table(
    "track_progress",
    "file_name string, file_bytes bigint, line_count bigint, accepted bigint, rejected bigint,"
    " open_line string, open_reason string",
    key=("file_name",),
)
ERROR_MESSAGES = {
    "missing": "The file is absent or has no lines.",
    "unreadable": "The file is there but could not be read to its end.",
}


def robot_id_from_file_name() -> Column:
    """Extract the robot id from ``file_name``; null for invalid names like t05.csv or t5.csv.bak."""
    return regexp_extract("file_name", TRACK_FILE_PATTERN, 1).try_cast("long")


def expected_track_files(robots: DataFrame) -> DataFrame:
    """Return the expected track ``file_name`` for each robot with a positive id."""
    file_name = concat(lit("t"), col("robot_id").cast("string"), lit(".csv"))
    return robots.filter(col("robot_id") > 0).select(file_name.alias("file_name"))


def classify_file_errors(
    failed_files: DataFrame, unreadable_files: DataFrame
) -> DataFrame:
    """Classify each failed file as unreadable if it is in ``unreadable_files``, otherwise as missing."""
    error_kinds = unreadable_files.select(
        "file_name", lit("unreadable").alias("error_kind")
    )
    messages = create_map(
        *[lit(text) for entry in ERROR_MESSAGES.items() for text in entry]
    )
    errors = (
        failed_files.select("file_name")
        .join(error_kinds, "file_name", "left")
        .fillna("missing")
    )
    return errors.withColumns(
        {"robot_id": robot_id_from_file_name(), "message": messages[col("error_kind")]}
    )


def track_chunks(lines: Lines) -> DataFrame:
    """Return the chunks of validly named track files, with their ``robot_id`` and zero ``lines_done``."""
    last_line_no = F.max("lines_through").over(Window.partitionBy("file_name"))
    derived_cols = {
        "robot_id": robot_id_from_file_name(),
        "lines_done": lit(0).cast("long"),
        "open_line_no": when(col("unterminated"), last_line_no),
    }
    chunks = line_ranges(lines.chunks).withColumns(derived_cols).drop("unterminated")
    # Referencing the counts blocks predicate pushdown, which would check the file name on every line.
    return chunks.filter(when(isnotnull("robot_id"), col("lines_through")) > 0)


def validate_track_lines(
    lines: DataFrame, chunks: DataFrame, keep_text: bool = False
) -> DataFrame:
    """Validate the lines after ``lines_done`` in the given ``track_chunks`` and materialize the result.

    Lines are numbered before validation, so an invalid line leaves a gap instead of shifting later
    ticks. Raw text is kept only for rejected and unterminated lines, unless ``keep_text`` is set.
    """
    numbered = with_file_row_number(lines, "line_no", chunks.drop("file_bytes"))
    validated = validate_lines(numbered.filter("line_no > lines_done"), FIELD_PARSERS)
    is_unterminated = col("line_no").eqNullSafe(col("open_line_no"))
    derived_cols = {
        "raw": when(isnotnull("reason") | is_unterminated | lit(keep_text), col("raw")),
        "is_open": is_unterminated,
        "place_in_chunk": count_if(isnull("reason")).over(chunk_window()),
    }
    return spool(
        validated.withColumns(derived_cols).drop(
            "position", "lines_done", "open_line_no"
        )
    )


def file_progress(checked: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build ``track_progress`` rows from validated lines. Fails if line counts do not reconcile."""
    actual = checked.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("accepted"),
        count("reason").alias("rejected"),
    )
    expected = chunks.groupBy("file_name").agg(
        F.max("file_bytes").alias("file_bytes"),
        F.max("lines_through").alias("line_count"),
        F.max("lines_done").alias("lines_done"),
    )
    unterminated_lines = checked.filter("is_open").selectExpr(
        "file_name", "raw AS open_line", "reason AS open_reason"
    )
    mismatch_error = raise_error(
        concat("file_name", lit(" changed while it was being loaded."))
    )
    verified_count = when(
        expr("lines_done + accepted + rejected = line_count"), col("line_count")
    )
    progress = expected.join(actual, "file_name", "left").join(
        unterminated_lines, "file_name", "left"
    )
    return progress.withColumn(
        "line_count", verified_count.otherwise(mismatch_error)
    ).drop("lines_done")


def trajectory_rows(checked: DataFrame) -> DataFrame:
    """Return the accepted samples with 1-based ids in robot and tick order, without re-sorting."""
    return with_group_offset(
        filter_accepted(checked), ["robot_id", "chunk"], "earlier_samples"
    ).select(
        (col("earlier_samples") + col("place_in_chunk")).alias("trajectory_id"),
        "robot_id",
        col("line_no").alias("timestamp"),
        "x_coord",
        "y_coord",
    )
