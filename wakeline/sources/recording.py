"""Readers for the raw lines of a recording. Blank lines are kept because each counts as a tick.

A recording is a folder containing ``robot.csv``, ``target_interval.csv`` and one ``t<N>.csv`` per
robot. To avoid millions of small files, each file type may instead be archived as a Parquet table
with one row per line. Both formats are read into the same schema:

    file_name   the file's base name
    chunk       identifies a bounded section of the file; increases with the byte offset
    position    the sort key for lines within a chunk
    raw_line    the text up to the line feed
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from wakeline.plans.scratch import checkpoint
from wakeline.sources.folder import Location
from wakeline.sources.store import Store
from wakeline.sources.tables import INTERVAL_LINES, ROBOT_LINES, TRACK_LINES, Table

ROBOT_FILE = "robot.csv"
INTERVAL_FILE = "target_interval.csv"
TRACK_FILES = "t*.csv"
FILE_PATTERNS = {
    ROBOT_LINES: ROBOT_FILE,
    INTERVAL_LINES: INTERVAL_FILE,
    TRACK_LINES: TRACK_FILES,
}

CHUNK_KEY = ["file_name", "chunk"]
CHUNK_BITS = 20
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BOM_BYTES = BYTE_ORDER_MARK.encode()
# Spark only prunes files when the file name is compared against literals. Hash buckets allow any
# number of requested files to be expressed as such a predicate.
FILE_BUCKETS = 1 << 16
FILE_BUCKET_EXPR = f"pmod(xxhash64(file_name), {FILE_BUCKETS})"


@dataclass(frozen=True)
class Lines:
    """Raw lines from a set of files, with metadata collected in a single pass.

    ``chunks`` holds the line ``count`` of each chunk of the readable files; only those chunks may
    be used. It also holds ``file_bytes``, if known, and ``unterminated``, which flags files with no
    trailing newline. ``unreadable`` holds the ``file_name`` of each remaining file.
    """

    rows: DataFrame
    chunks: DataFrame
    unreadable: DataFrame

    @classmethod
    def whole(cls, lines_df: DataFrame) -> "Lines":
        """Wrap lines that are known to be readable and complete, such as those from an archive."""
        defaults = {"file_bytes": lit(None).cast("long"), "unterminated": lit(False)}
        chunks_df = lines_df.groupBy(CHUNK_KEY).count().withColumns(defaults)
        return cls(lines_df, chunks_df, lines_df.select("file_name").limit(0))


class RecordingFiles:
    """Reader for one recording file type, identified by its archive table. Listings are cached."""

    def __init__(self, spark: SparkSession, folder: Location, archive: Table):
        source = Store(spark, folder)
        if not source.folder.exists("."):
            raise FileNotFoundError(f"No recording at {source.folder.uri}.")
        self._spark = spark
        self._folder = source.folder.uri
        self._pattern = FILE_PATTERNS[archive]
        self._archive = source.read(archive) if source.has(archive) else None
        if self._archive is not None and "file_name" not in archive.columns:
            self._archive = self._archive.withColumn("file_name", lit(self._pattern))

    def listing(self) -> DataFrame:
        """Return ``file_name`` and ``file_bytes`` (null for archives) for each non-empty file."""
        if self._archive is not None:
            file_names_df = self._archive.select("file_name").distinct()
            return file_names_df.withColumn("file_bytes", lit(None).cast("long"))
        files_df = self._binary_files.filter("length > 0")
        return files_df.select("_metadata.file_name", col("length").alias("file_bytes"))

    def read(self, file_names_df: DataFrame | None = None) -> Lines:
        """Read the lines of all files, or of at least those listed in ``file_names_df``."""
        file_filter = (
            lit(True)
            if file_names_df is None
            else _file_bucket_predicate(file_names_df)
        )
        if self._archive is not None:
            return Lines.whole(lines_from_archive(self._archive.filter(file_filter)))

        chunks_df = checkpoint(_get_intact_file_chunks(self._lenient_text, file_filter))
        bom_only_df = self._binary_files.filter(
            (col("length") == len(BOM_BYTES)) & (col("content") == lit(BOM_BYTES))
        )
        readable_df = chunks_df.select("file_name").union(
            bom_only_df.select("_metadata.file_name")
        )
        listed_df = self.listing().select("file_name").filter(file_filter)
        unreadable_df = checkpoint(
            listed_df.join(readable_df.filter(file_filter), "file_name", "left_anti")
        )
        text_df = self._lenient_text if unreadable_df.count() else self._text
        return Lines(
            with_line_position(with_split_metadata(text_df).filter(file_filter)),
            chunks_df,
            unreadable_df,
        )

    @cached_property
    def _text(self) -> DataFrame:
        return self._spark.read.text(
            self._folder, lineSep="\n", pathGlobFilter=self._pattern
        )

    @cached_property
    def _lenient_text(self) -> DataFrame:
        return self._lenient().text(
            self._folder, lineSep="\n", pathGlobFilter=self._pattern
        )

    @cached_property
    def _binary_files(self) -> DataFrame:
        return self._lenient().load(
            self._folder, "binaryFile", pathGlobFilter=self._pattern
        )

    def _lenient(self):
        return self._spark.read.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )


def lines_from_archive(archive_df: DataFrame) -> DataFrame:
    """Convert the rows of an archive table to the common line schema."""
    chunk = shiftright("byte_offset", CHUNK_BITS).alias("chunk")
    return archive_df.select(
        "file_name", chunk, col("byte_offset").alias("position"), "raw_line"
    )


def with_split_metadata(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each line of a text scan with its file name and its split offset as ``chunk``."""
    return text_df.select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("chunk"),
        col("value").alias("raw_line"),
        *extra_cols,
    )


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Add ``position``. Call this directly after a text scan, which reads each split in order."""
    return lines_df.withColumn("position", monotonically_increasing_id())


def _file_bucket_predicate(file_names_df: DataFrame) -> Column:
    buckets = [
        str(bucket)
        for (bucket,) in file_names_df.selectExpr(FILE_BUCKET_EXPR).distinct().collect()
    ]
    return (
        expr(f"{FILE_BUCKET_EXPR} IN ({', '.join(buckets)})") if buckets else lit(False)
    )


def _get_intact_file_chunks(text_df: DataFrame, file_filter: Column) -> DataFrame:
    """Return the chunks of files whose line lengths add up to the file size.

    Any other file must be excluded entirely. Skipping only its corrupt part, as Spark can, would
    shift every later sample to the wrong tick. Each line is counted with a line feed, and Spark
    strips the byte-order mark, so the byte difference also shows whether the file ends in a newline.
    """
    lines_df = with_split_metadata(
        text_df, col("_metadata.file_size").alias("file_bytes")
    ).filter(file_filter)
    chunks_df = lines_df.groupBy(*CHUNK_KEY, "file_bytes").agg(
        count("*").alias("count"), F.sum(octet_length("raw_line") + 1).alias("bytes")
    )
    missing_bytes = col("file_bytes") - F.sum("bytes").over(
        Window.partitionBy("file_name")
    )
    return (
        chunks_df.withColumn("shortfall", missing_bytes)
        .filter(col("shortfall") <= len(BOM_BYTES))
        .withColumn("unterminated", ~col("shortfall").isin(0, len(BOM_BYTES)))
        .drop("bytes", "shortfall")
    )
