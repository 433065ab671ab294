"""Standard reports on a store: extents, proximity of a robot pair, and speeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from wakeline.functions.geometry import CLOSE_THRESHOLD_CM
from wakeline.functions.speed import NOT_SLOW, SLOW, SLOW_CM_PER_SEC, UNKNOWN
from wakeline.jobs.results import deliver
from wakeline.operators import extents, pair, speeds
from wakeline.plans.scratch import checkpoint
from wakeline.sources.folder import Location
from wakeline.sources.store import Store
from wakeline.sources.tables import ROBOTS, TARGET_INTERVALS, TRAJECTORIES

# Use standard CSV quoting. Do not trim, as names may differ only in leading or trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def report_extents(store: Store, output_store: Store) -> DataFrame:
    """Compute ``x_extents`` and ``y_extents`` in one pass, write both and return them combined."""
    xy_extents = checkpoint(
        extents.compute_extents(*store.read_all(TRAJECTORIES, ROBOTS))
    )
    deliver(
        output_store,
        {f"{axis}_extents": extents.select_axis(xy_extents, axis) for axis in "xy"},
    )
    return xy_extents


def report_pair(
    store: Store,
    output_store: Store,
    robot_a: str,
    robot_b: str,
    threshold: float = CLOSE_THRESHOLD_CM,
) -> dict[str, DataFrame]:
    """Write a robot pair's ``close_regions`` and ``close_duration`` and return the stored tables."""
    return deliver(output_store, _pair_results(store, robot_a, robot_b, threshold))


def run_analysis(
    store: Store,
    output_store: Store,
    robot_a: str,
    robot_b: str,
    threshold: float = CLOSE_THRESHOLD_CM,
    slow_below: float = SLOW_CM_PER_SEC,
) -> DataFrame:
    """Write ``close_regions``, ``close_duration`` and ``interval_speeds`` in one commit.

    Returns a single-row summary of the stored results.
    """
    tables = store.read_all(TRAJECTORIES, ROBOTS, TARGET_INTERVALS)
    results = _pair_results(store, robot_a, robot_b, threshold)
    results["interval_speeds"] = speeds.interval_speeds(*tables, slow_below)
    stored = deliver(output_store, results)

    regions = stored["close_regions"]
    duration_secs = col("region_end_time") - col("region_start_time") + 1
    flags = {"slow_rows": SLOW, "not_slow_rows": NOT_SLOW, "no_data_rows": UNKNOWN}
    flag_counts = [
        count_if(col("is_slower") == flag).alias(name) for name, flag in flags.items()
    ]
    return (
        stored["interval_speeds"]
        .agg(*flag_counts)
        .select(
            regions.agg(count("*")).scalar().alias("region_count"),
            regions.agg(zeroifnull(F.sum(duration_secs))).scalar().alias("region_secs"),
            stored["close_duration"].scalar().alias("total_close_duration_secs"),
            *flags,
        )
    )


def publish_speed_report(
    store: Store, output_folder: Location, slow_below: float = SLOW_CM_PER_SEC
) -> DataFrame:
    """Write the speed report as CSV to a new folder and return it. File name order matches row order."""
    tables = store.read_all(TRAJECTORIES, ROBOTS, TARGET_INTERVALS)
    report = speeds.speed_report(
        checkpoint(speeds.interval_speeds(*tables, slow_below))
    )
    report.write.csv(str(output_folder), **CSV_OPTIONS)
    return report


def _pair_results(
    store: Store, robot_a: str, robot_b: str, threshold: float
) -> dict[str, DataFrame]:
    tables = store.read_all(TRAJECTORIES, ROBOTS)
    close_samples = checkpoint(
        pair.find_close_samples(*tables, robot_a, robot_b, threshold)
    )
    return {
        "close_regions": pair.close_regions(close_samples),
        "close_duration": pair.close_duration(close_samples),
    }
