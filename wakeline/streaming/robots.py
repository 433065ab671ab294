"""Running aggregates per robot, held in Spark's state store. Changed rows are upserted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from wakeline.ingest.reports import filter_valid_reports
from wakeline.operators.extents import compute_extents_by_id
from wakeline.sources.tables import Table
from wakeline.streaming.sink import StoreSink

LIVE_EXTENTS = Table(
    "live_extents",
    "robot_id bigint, max_x_reached double, min_x_reached double,"
    " max_y_reached double, min_y_reached double",
    key=("robot_id",),
)
LATEST_POSITIONS = Table(
    "latest_positions",
    "robot_id bigint, report_id bigint, timestamp bigint, x_coord double, y_coord double",
    key=("robot_id",),
)


def start_extents_stream(reports: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain ``live_extents``. Rows are keyed by id, so a robot can be registered later."""
    extents = compute_extents_by_id(filter_valid_reports(reports))
    return sink.start(
        "extents", extents, lambda batch: sink.store.upsert(LIVE_EXTENTS, batch)
    )


def start_latest_positions_stream(
    reports: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Maintain ``latest_positions`` at each robot's latest tick. The lowest report id breaks ties."""
    latest_report = max_by(
        struct(LATEST_POSITIONS.columns[1:]),
        struct("timestamp", bitwise_not("report_id")),
    )
    latest_by_robot = (
        filter_valid_reports(reports)
        .groupBy("robot_id")
        .agg(latest_report.alias("newest"))
    )
    return sink.start(
        "latest_positions",
        latest_by_robot.select("robot_id", "newest.*"),
        lambda batch: sink.store.upsert(LATEST_POSITIONS, batch),
    )
