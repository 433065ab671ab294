"""Incremental ingestion of track files: resuming interrupted loads and loading appended lines.

``track_progress`` records how far each file has been read. It is written only in the same commit as
the file's samples, so neither an interruption nor another command can leave the two inconsistent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wakeline.ingest.lines import (
    FILE_ERRORS,
    LINE_KEY,
    LOAD_REPORT,
    REJECTED_LINES,
    filter_accepted,
    summarize_files,
    filter_rejected,
)
from wakeline.ingest.samples import append_samples
from wakeline.ingest.tracks import (
    TRACK_PROGRESS,
    validate_track_lines,
    classify_file_errors,
    file_progress,
    robot_id_from_file_name,
    track_chunks,
)
from wakeline.plans.concurrency import run_concurrently
from wakeline.plans.joins import with_join_hint
from wakeline.plans.scratch import checkpoint, temporary_spools
from wakeline.sources.folder import Location
from wakeline.sources.recording import FILE_BUCKET_EXPR, RecordingFiles, Lines
from wakeline.sources.store import Store
from wakeline.sources.tables import SAMPLE_KEY, TRACK_LINES, TRAJECTORIES

DUPLICATE = "duplicate"


def load_new_files(store: Store, input_dir: Location, waves: int = 16) -> int:
    """Load track files that are not yet in the store and return the number of commits made.

    Files are bucketed into ``waves`` batches that commit one at a time, so an interruption loses at
    most one batch of work. Each batch opens only its own pending files.
    """
    files = RecordingFiles(store.spark, input_dir, TRACK_LINES)
    progress_df = store.read_or_empty(TRACK_PROGRESS)
    pending_df = _list_track_files(files).join(progress_df, "file_name", "left_anti")
    pending_df = checkpoint(
        pending_df.withColumn("wave", expr(FILE_BUCKET_EXPR) % waves)
    )

    num_commits = 0
    for (wave,) in sorted(pending_df.select("wave").distinct().collect()):
        lines = files.read(pending_df.filter(col("wave") == wave))
        num_commits += store_new_lines(store, lines, new_files_only=True)
    return num_commits


def load_new_lines(store: Store, input_dir: Location) -> bool:
    """Load lines appended to the track files since the last run. Return whether anything changed.

    Files whose size is unchanged are not opened. A final line without a newline is loaded, since
    complete files may end that way, and is corrected later if it was only partially written.
    """
    files = RecordingFiles(store.spark, input_dir, TRACK_LINES)
    progress_df = store.read_or_empty(TRACK_PROGRESS)
    changed_df = _list_track_files(files).join(
        progress_df, ["file_name", "file_bytes"], "left_anti"
    )
    return store_new_lines(store, files.read(changed_df))


@temporary_spools()
def store_new_lines(store: Store, lines: Lines, new_files_only: bool = False) -> bool:
    """Store track file lines past the recorded progress. Return whether anything changed.

    A line whose robot and tick are already stored is rejected, regardless of that sample's source.
    Previously processed chunks are only counted, not shuffled or parsed again.
    """
    progress_df = store.read_or_empty(TRACK_PROGRESS)
    chunks_df = track_chunks(lines)
    completed_lines = zeroifnull(
        col("line_count") - isnotnull("open_line").cast("long")
    )
    is_pending = (
        isnull("line_count")
        if new_files_only
        else completed_lines < col("lines_through")
    )
    pending_df = chunks_df.join(
        progress_df.drop("file_bytes"), "file_name", "left"
    ).filter(is_pending)
    pending_df = checkpoint(
        pending_df.withColumn("lines_done", completed_lines).select(chunks_df.columns)
    )

    initial_version = store.version
    with store.transaction():
        if num_chunks := pending_df.count():
            prev_progress_df = checkpoint(
                progress_df.join(pending_df, "file_name", "left_semi")
            )
            _write_chunks(store, lines.rows, pending_df, num_chunks, prev_progress_df)
        _update_file_errors(store, lines.unreadable, pending_df)
    return bool(num_chunks) or store.version != initial_version


def _list_track_files(files: RecordingFiles) -> DataFrame:
    return files.listing().filter(robot_id_from_file_name().isNotNull())


def _write_chunks(
    store: Store,
    lines_df: DataFrame,
    chunks_df: DataFrame,
    num_chunks: int,
    prev_progress_df: DataFrame,
) -> None:
    validated_df = validate_track_lines(
        lines_df, with_join_hint(chunks_df, num_chunks), keep_text=True
    )
    unterminated_df = prev_progress_df.filter(isnotnull("open_line")).withColumnRenamed(
        "line_count", "line_no"
    )
    unterminated_df = with_join_hint(
        unterminated_df.select(*LINE_KEY, "open_line", "open_reason"), num_chunks
    )
    validated_df = validated_df.join(unterminated_df, LINE_KEY, "left").withColumn(
        "timestamp", col("line_no")
    )
    is_unchanged = col("raw").eqNullSafe(col("open_line"))
    if unterminated_df.count():
        _retract_partial_lines(
            store, validated_df.filter(col("raw") != col("open_line"))
        )

    duplicate_keys_df = append_samples(
        store, filter_accepted(validated_df).filter(~is_unchanged), SAMPLE_KEY
    ).refused_keys
    validated_df = validated_df.join(
        duplicate_keys_df.withColumn("clash", lit(DUPLICATE)), list(SAMPLE_KEY), "left"
    )
    reason = when(is_unchanged, col("open_reason")).otherwise(
        coalesce("reason", "clash")
    )
    validated_df = validated_df.withColumn("reason", reason)

    def write_rejected_lines() -> None:
        store.append(
            REJECTED_LINES, filter_rejected(validated_df.filter(~is_unchanged))
        )

    def write_progress_and_report() -> None:
        progress_df = store.upsert(
            TRACK_PROGRESS,
            _accumulate_progress(
                file_progress(validated_df, chunks_df), prev_progress_df
            ),
        )
        store.upsert(LOAD_REPORT, summarize_files(progress_df))

    run_concurrently(
        store.spark,
        lambda write: write(),
        [write_rejected_lines, write_progress_and_report],
    )


def _retract_partial_lines(store: Store, revised_df: DataFrame) -> None:
    """Delete the samples or quarantined rows that were loaded from partially written lines."""
    if revised_df.isEmpty():
        return
    for table, predicate in ((TRAJECTORIES, isnull), (REJECTED_LINES, isnotnull)):
        store.upsert(
            table,
            store.read(table).limit(0),
            clear=revised_df.filter(predicate("open_reason")),
        )


def _accumulate_progress(
    progress_df: DataFrame, prev_progress_df: DataFrame
) -> DataFrame:
    """Add counts from previous runs, excluding any unterminated line, which this run recounted."""
    was_rejected = isnotnull("open_reason").cast("long")
    was_accepted = isnotnull("open_line").cast("long") - was_rejected
    prev_counts_df = prev_progress_df.select(
        "file_name",
        (col("accepted") - was_accepted).alias("accepted_before"),
        (col("rejected") - was_rejected).alias("rejected_before"),
    )
    totals = {
        name: col(name) + zeroifnull(f"{name}_before")
        for name in ("accepted", "rejected")
    }
    return progress_df.join(prev_counts_df, "file_name", "left").withColumns(totals)


def _update_file_errors(
    store: Store, unreadable_df: DataFrame, loaded_df: DataFrame
) -> None:
    """Record new track file errors and clear the errors of files that have now been read."""
    existing_errors_df = store.read_or_empty(FILE_ERRORS)
    current_errors_df = classify_file_errors(
        unreadable_df.filter(robot_id_from_file_name().isNotNull()), unreadable_df
    )
    new_errors_df = current_errors_df.join(
        existing_errors_df, ["file_name", "error_kind"], "left_anti"
    )
    resolved_errors_df = existing_errors_df.join(loaded_df, "file_name", "left_semi")
    if not new_errors_df.unionByName(resolved_errors_df).isEmpty():
        store.upsert(FILE_ERRORS, new_errors_df, clear=resolved_errors_df)
