"""Interval speeds computed from the report stream."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.speed import SLOW_CM_PER_SEC
from wakeline.jobs.speed_table import SpeedTable
from wakeline.streaming.samples import COUNTED_REPORTS, upsert_first_reports
from wakeline.streaming.sink import StoreSink

SPEED_REPORTS = replace(COUNTED_REPORTS, name="speed_reports")


def start_interval_speeds_stream(
    reports: DataFrame,
    sink: StoreSink,
    robots: DataFrame,
    intervals: DataFrame,
    slow_threshold: float = SLOW_CM_PER_SEC,
) -> StreamingQuery:
    """Maintain ``current_speeds``. A late report splits the step that contains its timestamp."""
    speed_table = SpeedTable(sink.store, robots, intervals, slow_threshold)

    def process_batch(batch: DataFrame) -> None:
        upserted_reports = upsert_first_reports(sink.store, SPEED_REPORTS, batch)
        speed_table.update(sink.store.reader(SPEED_REPORTS), upserted_reports)

    return sink.start(
        "interval_speeds", reports, process_batch, [float(slow_threshold)]
    )
