"""Streaming period tables. A late report can extend, merge or split periods at any time."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM, is_close
from wakeline.functions.ticks import MAX_TICK
from wakeline.ingest.reports import filter_valid_reports
from wakeline.operators.pair import join_pair_samples
from wakeline.operators.regions import BOX_AGGREGATES, to_point_regions
from wakeline.operators.register import lookup_robot_ids
from wakeline.plans.blocks import rows_in_blocks, read_robot_rows, get_distinct_blocks
from wakeline.plans.runs import RunSpec, with_tick_spans
from wakeline.plans.scratch import checkpoint
from wakeline.sources.store import Store
from wakeline.sources.tables import TIMESTAMP_ORDER, SAMPLE_KEY, Table
from wakeline.streaming.samples import COUNTED_REPORTS, upsert_first_reports
from wakeline.streaming.sink import StoreSink

# Sentinel block number for runs merged from partial runs. No real block uses it.
MERGED_RUNS_BLOCK = MAX_TICK
BLOCK_KEY = ("robot_id", "block")


@dataclass(frozen=True)
class RunTable:
    """A stored table of each robot's runs, together with the partial runs at block boundaries."""

    name: str
    runs: RunSpec
    measure_schema: str

    def read(self, store: Store) -> DataFrame:
        """Return the current runs."""
        return store.read_or_empty(self.table).drop("block")

    def update(self, store: Store, blocks: DataFrame, spans: DataFrame) -> None:
        """Replace the runs in ``blocks``. ``spans`` must contain every span in those blocks.

        Runs inside other blocks are unchanged. Only the affected robots' partial runs at block
        boundaries, at most two per block, are merged again.
        """
        robots = blocks.select("robot_id").distinct()
        partial_runs = checkpoint(self.runs.pieces(spans))
        with store.transaction():
            store.upsert(self.edges, partial_runs.filter("at_edge"), clear=blocks)
            boundary_runs = read_robot_rows(store.reader(self.edges), robots).filter(
                "at_edge"
            )
            merged_runs = self.runs.stitch(boundary_runs).withColumn(
                "block", lit(MERGED_RUNS_BLOCK)
            )
            store.upsert(
                self.table,
                partial_runs.filter("NOT at_edge")
                .drop("at_edge")
                .unionByName(merged_runs),
                clear=blocks.unionByName(
                    robots.withColumn("block", lit(MERGED_RUNS_BLOCK))
                ),
            )

    @property
    def table(self) -> Table:
        """The table definition for runs."""
        span_schema = (
            "robot_id bigint, block bigint, start_time bigint, end_time bigint"
        )
        return Table(self.name, f"{span_schema}, {self.measure_schema}", BLOCK_KEY)

    @property
    def edges(self) -> Table:
        """The table definition for each block's first and last partial run."""
        schema = f"{self.table.schema}, at_edge boolean"
        return Table(f"{self.name}_pieces", schema, key=BLOCK_KEY, order=BLOCK_KEY)


SESSION_PAUSE_SECS = 10
RADIO_SESSIONS = RunTable(
    "radio_sessions",
    RunSpec(["robot_id"], {"reported_secs": F.sum}, max_step=SESSION_PAUSE_SECS),
    "reported_secs bigint",
)
REPORTED_TICKS = Table(
    "reported_ticks", "robot_id bigint, timestamp bigint", order=TIMESTAMP_ORDER
)

LIVE_REGIONS = RunTable(
    "live_regions",
    RunSpec(["robot_id"], BOX_AGGREGATES),
    ", ".join(f"{bound} double" for bound in BOX_AGGREGATES),
)
PAIR_REPORTS = replace(COUNTED_REPORTS, name="pair_reports")


def start_radio_sessions_stream(reports: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Sessionize each robot's reported ticks by inactivity gap and maintain ``radio_sessions``."""
    store = sink.store

    def process_batch(batch: DataFrame) -> None:
        blocks = get_distinct_blocks(
            store.append(REPORTED_TICKS, batch.distinct()), "robot_id"
        )
        ticks = rows_in_blocks(store.reader(REPORTED_TICKS), blocks).distinct()
        spans = with_tick_spans(ticks).withColumn("reported_secs", lit(1))
        RADIO_SESSIONS.update(store, blocks, spans)

    return sink.start(
        "radio_sessions",
        filter_valid_reports(reports).select(*SAMPLE_KEY),
        process_batch,
    )


def start_close_regions_stream(
    reports: DataFrame,
    sink: StoreSink,
    robots: DataFrame,
    first_name: str,
    second_name: str,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> StreamingQuery:
    """Maintain ``live_regions`` for two named robots, keyed by the first robot's id."""
    store = sink.store
    first_id, second_id = lookup_robot_ids(robots, first_name, second_name)

    def with_first_robot_id(df: DataFrame) -> DataFrame:
        return df.withColumn("robot_id", lit(first_id).cast("long"))

    def process_batch(batch: DataFrame) -> None:
        blocks = get_distinct_blocks(upsert_first_reports(store, PAIR_REPORTS, batch))
        block_reports = rows_in_blocks(store.reader(PAIR_REPORTS), blocks)
        close_samples = join_pair_samples(block_reports, first_id, second_id).filter(
            is_close(threshold)
        )
        LIVE_REGIONS.update(
            store,
            with_first_robot_id(blocks),
            with_first_robot_id(to_point_regions(close_samples)),
        )

    pair_reports = reports.filter(col("robot_id").isin(first_id, second_id))
    return sink.start(
        "close_regions",
        pair_reports,
        process_batch,
        [first_id, second_id, float(threshold)],
    )
