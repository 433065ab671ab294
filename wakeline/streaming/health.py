"""Feed health metrics, aggregated by the minute in which reports were received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.ticks import MINUTE, period_start
from wakeline.ingest.reports import report_rejection_reason
from wakeline.plans.blocks import rows_in_blocks, get_distinct_blocks
from wakeline.sources.tables import Table
from wakeline.streaming.sink import StoreSink

# robot_id and delay are null for invalid reports.
RECEIPTS = Table(
    "receipts",
    "minute_start bigint, report_id bigint, robot_id bigint, delay bigint",
    order=("minute_start",),
)
FEED_HEALTH = Table(
    "feed_health",
    "minute_start bigint, reports bigint, invalid_reports bigint, robot_count bigint,"
    " late_reports bigint, max_delay bigint",
    key=("minute_start",),
)


def start_feed_health_stream(
    reports: DataFrame, sink: StoreSink, late_after_secs: int = MINUTE
) -> StreamingQuery:
    """Start a query that maintains ``feed_health``, deduplicating reports across all batches."""
    store = sink.store
    is_valid = report_rejection_reason().isNull()
    receipts = reports.select(
        period_start("received_time", MINUTE).alias("minute_start"),
        "report_id",
        when(is_valid, col("robot_id")).alias("robot_id"),
        when(is_valid, col("received_time") - col("timestamp")).alias("delay"),
    )

    def process_batch(batch: DataFrame) -> None:
        new_receipts = store.append(RECEIPTS, batch.distinct())
        affected_minutes = get_distinct_blocks(
            new_receipts, "minute_start", tick="minute_start"
        )
        metrics = (
            rows_in_blocks(
                store.reader(RECEIPTS), affected_minutes, tick="minute_start"
            )
            .distinct()
            .groupBy("minute_start")
            .agg(
                count("*").alias("reports"),
                count_if(isnull("robot_id")).alias("invalid_reports"),
                count_distinct("robot_id").alias("robot_count"),
                count_if(col("delay") > late_after_secs).alias("late_reports"),
                F.max("delay").alias("max_delay"),
            )
        )
        store.upsert(FEED_HEALTH, metrics)

    return sink.start("feed_health", receipts, process_batch, [late_after_secs])
