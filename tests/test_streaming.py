"""Tests that streaming output is independent of input order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import make_edge_case_tables
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    write_tables,
)
from tests.support.reading import scans
from wakeline.functions.ticks import BLOCK_TICKS
from wakeline.ingest.lines import REJECTED_LINES
from wakeline.queries import live
from wakeline.sources.store import Store
from wakeline.sources.tables import POSITION_REPORTS, ROBOTS, TARGET_INTERVALS
from wakeline.streaming.feeds import read_report_stream
from wakeline.streaming.robots import LATEST_POSITIONS, start_latest_positions_stream
from wakeline.streaming.samples import INVALID_REPORTS
from wakeline.streaming.sink import RestartError, StoreSink

REPORT_JOBS = [
    live.stream_reports_to_table,
    live.stream_extents,
    live.stream_latest_position,
    live.stream_close_regions,
    live.stream_proximity_alerts,
    live.stream_interval_speeds,
    live.stream_feed_health,
    live.stream_radio_sessions,
    live.stream_stall_alerts,
]


class ReportFeed:
    """A test feed that writes reports to a landing directory one file at a time."""

    def __init__(self, spark, base_dir):
        static_tables = {
            table: make_edge_case_tables()[table]
            for table in (ROBOTS, TARGET_INTERVALS)
        }
        self.spark = spark
        self.output = base_dir / "output"
        self.data_dir = write_tables(base_dir / "data", static_tables)
        self.landing = base_dir / "data" / "position_reports.parquet"
        self.landing.mkdir()

    def deliver(self, reports):
        file_name = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(POSITION_REPORTS, reports), self.landing / f".{file_name}"
        )
        (self.landing / f".{file_name}").rename(self.landing / file_name)

    def catch_up(self, job):
        return job(self.spark, self.data_dir, output=str(self.output))

    def forget_last_batch(self):
        """Simulate a crash between the store commit and Spark's checkpoint commit."""
        latest_commit = max(
            self.output.glob("streams/*/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)
        latest_commit.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return ReportFeed(spark, tmp_path)


def test_late_reports_merge_and_split_regions_across_block_boundary(feed):
    def run_and_get_periods():
        return sorted(
            row[:2] for row in collect_rows(feed.catch_up(live.stream_close_regions))
        )

    before, boundary, after = range(BLOCK_TICKS - 1, BLOCK_TICKS + 2)
    sample_keys = [(7, before), (7, boundary), (7, after), (3, before), (3, after)]
    feed.deliver([(100 + n, *key, 0.0, 0.0, 5000) for n, key in enumerate(sample_keys)])
    assert run_and_get_periods() == [(before, before), (after, after)]
    feed.deliver([(200, 3, boundary, 0.0, 0.0, 9000)])
    assert run_and_get_periods() == [(before, after)]
    feed.deliver([(1, 3, before, 50.0, 0.0, 9001), (300, 3, after, 50.0, 0.0, 9001)])
    assert run_and_get_periods() == [(boundary, after)]


def test_stall_alert_is_retracted_when_late_report_shows_movement(feed):
    feed.deliver([(tick, 7, tick, 0.0, 0.0, tick) for tick in range(10, 25)])
    assert collect_rows(feed.catch_up(live.stream_stall_alerts)) == [(7, 0, 15, 0, 0)]
    feed.deliver([(99, 7, 12, 1.0, 0.0, 5000)])
    assert collect_rows(feed.catch_up(live.stream_stall_alerts)) == []


def test_invalid_reports_are_quarantined_once(spark, feed):
    for _ in range(2):
        feed.deliver([(1, None, 1, 0.0, 0.0, 1), (2, 7, 1, float("inf"), 0.0, 1)])
        assert feed.catch_up(live.stream_reports_to_table).count() == 0
    invalid_df = (
        Store(spark, feed.output).read(INVALID_REPORTS).select("report_id", "reason")
    )
    assert_same_rows(invalid_df, [(1, "missing"), (2, "not_finite")])


def test_failed_batch_is_applied_exactly_once_on_restart(spark, feed):
    def run_stream(fail):
        sink = StoreSink(Store(spark, feed.output))

        def process_batch(batch_df):
            sink.store.append(POSITION_REPORTS, batch_df)
            if fail and sink.store.version:
                raise InterruptedError

        stream_df = read_report_stream(spark, feed.data_dir, maxFilesPerTrigger="1")
        sink.start("copy", stream_df, process_batch).awaitTermination()
        return sink.store.read(POSITION_REPORTS)

    reports = [(n, 7, n, 0.0, 0.0, n) for n in range(3)]
    for report in reports:
        feed.deliver([report])
    with pytest.raises(StreamingQueryException):
        run_stream(fail=True)
    assert_same_rows(run_stream(fail=False), reports)


def test_running_stream_picks_up_new_files(spark, feed):
    sink = StoreSink(Store(spark, feed.output), every="200 milliseconds")
    query = start_latest_positions_stream(
        read_report_stream(spark, feed.data_dir), sink
    )
    try:
        for report_id, tick, expected_tick in [(1, 5, 5), (2, 9, 9), (3, 7, 9)]:
            feed.deliver([(report_id, 7, tick, 0.0, 0.0, 10)])
            query.processAllAvailable()
            assert (
                Store(spark, feed.output).read(LATEST_POSITIONS).first().timestamp
                == expected_tick
            )
    finally:
        query.stop()


def test_csv_track_files_are_ingested_on_arrival(many_partitions, feed):
    data_dir = feed.landing.parent
    (data_dir / "t1.csv").write_text("".join(f"{tick},0\n" for tick in range(1, 3001)))
    feed.catch_up(live.stream_track_files)
    feed.forget_last_batch()
    (data_dir / "t2.csv").write_text("\n2,0\n")
    (data_dir / "t02.csv").write_text("9,9\n")

    expected = [(1, tick, tick, 0) for tick in range(1, 3001)] + [(2, 2, 2, 0)]
    assert_same_rows(feed.catch_up(live.stream_track_files), expected)
    rejected_df = Store(many_partitions, feed.output).read(REJECTED_LINES)
    assert collect_rows(rejected_df) == [("t2.csv", 1, "", "empty")]


@pytest.mark.parametrize(
    "job",
    [live.stream_radio_sessions, live.stream_interval_speeds, live.stream_stall_alerts],
)
def test_rows_scanned_for_late_and_new_reports_do_not_scale_with_history(
    spark, tmp_path, job
):
    def count_rows_scanned(num_ticks):
        feed = ReportFeed(spark, tmp_path / str(num_ticks))
        feed.deliver(
            [(tick, 7, tick, 0.0, 0.0, tick) for tick in range(0, num_ticks, 10)]
        )
        feed.catch_up(job)
        feed.deliver(
            [(tick, 7, tick, 0.0, 0.0, num_ticks) for tick in (1, num_ticks - 1)]
        )
        with scans(spark) as rows_scanned:
            feed.catch_up(job)
        return rows_scanned["parquet"]

    assert 0 < count_rows_scanned(3_000_000) < 1.5 * count_rows_scanned(300_000)


def test_restart_with_changed_settings_or_missing_checkpoint_raises(spark, feed):
    feed.deliver([(1, 7, 1, 0.0, 0.0, 1)])
    feed.catch_up(live.stream_proximity_alerts)
    with pytest.raises(RestartError):
        live.stream_proximity_alerts(
            spark, feed.data_dir, threshold=2, output=str(feed.output)
        )
    (feed.output / "streams").rename(feed.output / "mislaid")
    with pytest.raises(RestartError):
        feed.catch_up(live.stream_proximity_alerts)
