"""Streaming sources for the streaming jobs. Any stream with the same columns can be used instead."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources import recording
from wakeline.sources.folder import Folder, Location
from wakeline.sources.tables import POSITION_REPORTS, TRACK_LINES, Table


def read_report_stream(
    spark: SparkSession, folder: Location, **options: str
) -> DataFrame:
    """The files of ``position_reports.parquet`` as they land. Options go to Spark's file source."""
    return _read_table_stream(spark, folder, POSITION_REPORTS, options)


def read_track_file_stream(
    spark: SparkSession, folder: Location, **options: str
) -> DataFrame:
    """Read a recording's track files as a stream of lines.

    Each track file must arrive atomically: moved into the folder, or archived in a single delivery.
    """
    if Folder(spark, folder).exists(f"{TRACK_LINES.name}.parquet"):
        return recording.lines_from_archive(
            _read_table_stream(spark, folder, TRACK_LINES, options)
        )
    reader = spark.readStream.options(**options)
    raw_lines = reader.text(
        str(folder), lineSep="\n", pathGlobFilter=recording.TRACK_FILES
    )
    return recording.with_split_metadata(raw_lines)


def _read_table_stream(
    spark: SparkSession, folder: Location, table: Table, options: dict[str, str]
) -> DataFrame:
    name = f"{table.name}.parquet"
    parent = Folder(spark, folder)
    if not parent.exists(name):
        raise FileNotFoundError(f"No feed '{name}' in {parent.uri}.")
    # Use a glob pattern so the name can match either a single file or a directory.
    path_glob = f"{parent.uri}/{{{name}}}"
    return spark.readStream.schema(table.schema).options(**options).parquet(path_glob)
