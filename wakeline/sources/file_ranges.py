"""Per-file min/max statistics for pruning files in large sorted folders.

Parquet's own statistics skip pages, but only after every file has been listed and its footer read.
Relying on them alone would make each micro-batch more expensive as the history grows.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from wakeline.plans.ranges import Spans
from wakeline.sources.folder import Folder

# The leading underscore stops Spark from reading this as a data file.
RANGES_FILE = "_ranges.json"
# Up to this many files, opening them all is cheaper than collecting statistics.
FILE_COUNT_THRESHOLD = 8


def has_many_files(root: Folder, subfolder: str) -> bool:
    """Return whether a subfolder has enough Parquet files to justify collecting statistics."""
    return (
        sum(file.endswith(".parquet") for file in root.names_in(subfolder))
        > FILE_COUNT_THRESHOLD
    )


def write_file_ranges(root: Folder, subfolder: str, scan_df: DataFrame) -> None:
    """Write per-file min/max statistics, given a scan of a subfolder's integer columns."""
    range_exprs = [
        array(F.min(column), F.max(column)).alias(column) for column in scan_df.columns
    ]
    file_stats = scan_df.groupBy("_metadata.file_name").agg(*range_exprs).collect()
    ranges = {file: dict(zip(scan_df.columns, bounds)) for file, *bounds in file_stats}
    root.publish_text(f"{subfolder}/{RANGES_FILE}", json.dumps(ranges))


def prune_files(root: Folder, subfolder: str, spans: Spans) -> list[str]:
    """Return the files in a subfolder that may contain rows within the spans.

    Fall back to the subfolder itself if there are no spans or no statistics.
    """
    if not spans or not root.exists(f"{subfolder}/{RANGES_FILE}"):
        return [subfolder]
    return [
        f"{subfolder}/{file}"
        for file, ranges in json.loads(
            root.read_text(f"{subfolder}/{RANGES_FILE}")
        ).items()
        if all(
            _overlaps_spans(*ranges[column], spans[column])
            for column in ranges.keys() & spans.keys()
        )
    ]


def _overlaps_spans(
    file_min: int | None, file_max: int | None, spans: list[tuple[int, int]]
) -> bool:
    return file_min is not None and any(
        start <= file_max and file_min <= end for start, end in spans
    )
