"""Full refresh of a store's tables from a recording."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wakeline.ingest import tracks
from wakeline.ingest.intervals import validate_interval_lines, interval_rows
from wakeline.ingest.lines import (
    FILE_ERRORS,
    LOAD_REPORT,
    REJECTED_LINES,
    summarize_files,
    line_counts,
    filter_rejected,
)
from wakeline.ingest.robots import validate_robot_lines, robot_rows
from wakeline.plans.concurrency import run_concurrently
from wakeline.plans.joins import with_join_hint
from wakeline.plans.scratch import checkpoint, temporary_spools
from wakeline.sources.folder import Location
from wakeline.sources.recording import INTERVAL_FILE, ROBOT_FILE, RecordingFiles
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    CORE_TABLES,
    INTERVAL_LINES,
    ROBOT_LINES,
    ROBOTS,
    TARGET_INTERVALS,
    TRACK_LINES,
    TRAJECTORIES,
    Table,
)

RAW_LINE_TABLES = {
    ROBOTS: ROBOT_LINES,
    TRAJECTORIES: TRACK_LINES,
    TARGET_INTERVALS: INTERVAL_LINES,
}
ROW_BUILDERS = {
    ROBOTS: robot_rows,
    TRAJECTORIES: tracks.trajectory_rows,
    TARGET_INTERVALS: interval_rows,
}
SINGLE_FILES = {ROBOTS: ROBOT_FILE, TARGET_INTERVALS: INTERVAL_FILE}


class ValidatedFiles(NamedTuple):
    """The validated lines, per-file counts and unreadable source files for one table."""

    lines: DataFrame
    counts: DataFrame
    unreadable: DataFrame


@temporary_spools()
def refresh(
    store: Store, input_folder: Location, tables: Sequence[Table] = CORE_TABLES
) -> None:
    """Rebuild tables from a recording and replace their source files' rows in the audit tables.

    The audit tables are ``rejected_lines``, ``load_report`` and ``file_errors``; their rows for
    other file types are preserved. All writes share one commit, so readers see either the old load
    or the new one, and an interrupted run is safe to retry. Missing or unreadable files never fail
    the run.
    """
    validated = validate_recording(store.spark, input_folder, tables)
    is_reloaded = _table_name_from_file().isin([table.name for table in tables])
    stored_robots = store.read(ROBOTS) if store.has(ROBOTS) else None

    def rebuild_table(table: Table) -> None:
        store.replace(table, ROW_BUILDERS[table](validated[table].lines))

    def replace_audit_rows(table: Table, df: DataFrame) -> DataFrame:
        unchanged = store.read_or_empty(table).filter(~is_reloaded)
        return store.replace(table, df.unionByName(unchanged)).filter(is_reloaded)

    def write_load_report() -> None:
        files = dict(validated)
        if TRAJECTORIES in files:
            progress = store.replace(tracks.TRACK_PROGRESS, files[TRAJECTORIES].counts)
            files[TRAJECTORIES] = files[TRAJECTORIES]._replace(counts=progress)
        report = replace_audit_rows(
            LOAD_REPORT, load_report(store.spark, files, stored_robots)
        )
        unreadable = _union_by_name(source.unreadable for source in files.values())
        replace_audit_rows(
            FILE_ERRORS,
            tracks.classify_file_errors(
                report.filter("status = 'missing'"), unreadable
            ),
        )

    write_rejected_lines = partial(
        replace_audit_rows, REJECTED_LINES, rejected_lines(validated)
    )
    writes = [
        *(partial(rebuild_table, table) for table in tables),
        write_rejected_lines,
        write_load_report,
    ]
    with store.transaction():
        run_concurrently(store.spark, lambda write: write(), writes)


def validate_recording(
    spark: SparkSession, input_folder: Location, tables: Sequence[Table] = CORE_TABLES
) -> dict[Table, ValidatedFiles]:
    """Read and validate the source files of each table."""

    def validate_files(table: Table) -> ValidatedFiles:
        lines = RecordingFiles(spark, input_folder, RAW_LINE_TABLES[table]).read()
        if table == TRAJECTORIES:
            chunks = checkpoint(tracks.track_chunks(lines))
            validated = tracks.validate_track_lines(
                lines.rows, with_join_hint(chunks, chunks.count())
            )
            unreadable = lines.unreadable.filter(
                tracks.robot_id_from_file_name().isNotNull()
            )
            return ValidatedFiles(
                validated, tracks.file_progress(validated, chunks), unreadable
            )
        validated = (
            validate_robot_lines(lines)
            if table == ROBOTS
            else validate_interval_lines(lines)
        )
        return ValidatedFiles(validated, line_counts(validated), lines.unreadable)

    return run_concurrently(spark, validate_files, tables)


def rejected_lines(validated: Mapping[Table, ValidatedFiles]) -> DataFrame:
    """Return every rejected line with its file name, line number and reason."""
    return _union_by_name(
        filter_rejected(source.lines) for source in validated.values()
    )


def load_report(
    spark: SparkSession,
    validated: Mapping[Table, ValidatedFiles],
    robots: DataFrame | None = None,
) -> DataFrame:
    """Return the load status and line counts of every file that was read or expected.

    One track file is expected per robot. Robots come from the validated robot list if present,
    otherwise from ``robots``.
    """
    counts = [
        df for source in validated.values() for df in (source.counts, source.unreadable)
    ]
    for table in validated.keys() & SINGLE_FILES.keys():
        counts.append(spark.sql("SELECT ? AS file_name", args=[SINGLE_FILES[table]]))
    robots = robot_rows(validated[ROBOTS].lines) if ROBOTS in validated else robots
    if robots is not None and TRAJECTORIES in validated:
        counts.append(tracks.expected_track_files(robots))
    return summarize_files(_union_by_name(counts))


def summarize_store(store: Store) -> DataFrame:
    """Return the row count, id range and rejected line count of each core table."""
    table_name = _table_name_from_file()
    rejected = store.read(REJECTED_LINES)

    def summarize_table(table: Table) -> DataFrame:
        ids = store.read(table).select(col(table.columns[0]).alias("id"))
        return _union_by_name(
            [ids, rejected.filter(table_name == table.name).select("line_no")]
        ).agg(
            lit(table.name).alias("table_name"),
            count("id").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count("line_no").alias("rejected_lines"),
        )

    return _union_by_name(map(summarize_table, CORE_TABLES))


def _table_name_from_file() -> Column:
    table_name = lit(TRAJECTORIES.name)
    for table, file_name in SINGLE_FILES.items():
        table_name = when(col("file_name") == file_name, table.name).otherwise(
            table_name
        )
    return table_name


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
