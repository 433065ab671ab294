"""Helpers for counting the rows output by Spark file scans."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def scans(spark: SparkSession) -> Iterator[Counter]:
    """Count rows scanned inside the block by file format. The counter is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).count()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    row_counts = Counter()
    start_execution_id = run_marker_query()
    yield row_counts
    for execution_id in range(start_execution_id + 1, run_marker_query()):
        if status_store.execution(execution_id).isDefined():
            metric_values = dict(
                map(_to_tuple, _iter_scala(status_store.executionMetrics(execution_id)))
            )
            for node in _iter_scala(status_store.planGraph(execution_id).allNodes()):
                for metric in (
                    _iter_scala(node.metrics())
                    if node.name().startswith("Scan ")
                    else ()
                ):
                    if metric.name() == "number of output rows":
                        count = metric_values.get(metric.accumulatorId(), "0").replace(
                            ",", ""
                        )
                        row_counts[node.name().split()[1]] += int(count)


def _iter_scala(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _to_tuple(entry) -> tuple:
    return entry._1(), entry._2()
