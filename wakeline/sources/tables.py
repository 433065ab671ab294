"""Table definitions with explicit schemas. Schema inference is never used."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: its name, flat schema and upsert key.

    A table with an ``order`` is stored sorted by those columns in small Parquet pages, so that a
    selective filter on the first sort column can skip non-matching pages.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)


SAMPLE_KEY = ("robot_id", "timestamp")
TIMESTAMP_ORDER = ("timestamp",)
SAMPLE_COLUMNS = (*SAMPLE_KEY, "x_coord", "y_coord")
SAMPLE_SCHEMA = "robot_id bigint, timestamp bigint, x_coord double, y_coord double"

ROBOTS = Table("robots", "robot_id bigint, name string")
TRAJECTORIES = Table(
    "trajectories", f"trajectory_id bigint, {SAMPLE_SCHEMA}", SAMPLE_KEY
)
TARGET_INTERVALS = Table(
    "target_intervals",
    "interval_id bigint, start_time bigint, end_time bigint, event_type string",
)
CORE_TABLES = (ROBOTS, TRAJECTORIES, TARGET_INTERVALS)

POSITION_REPORTS = Table(
    "position_reports", f"report_id bigint, {SAMPLE_SCHEMA}, received_time bigint"
)
WATCH_PAIRS = Table(
    "watch_pairs", "pair_id bigint, name_a string, name_b string, threshold double"
)

ROBOT_LINES = Table("robot_lines", "byte_offset bigint, raw_line string")
TRACK_LINES = Table(
    "track_lines", "file_name string, byte_offset bigint, raw_line string"
)
INTERVAL_LINES = Table("interval_lines", "byte_offset bigint, raw_line string")
