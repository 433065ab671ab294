"""Steps between consecutive samples of a track, used as input to all motion analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lag, try_divide, when

from wakeline.functions.geometry import length
from wakeline.plans.blocks import (
    block_window,
    drop_padding,
    with_boundary_rows,
    with_margin,
)
from wakeline.sources.tables import SAMPLE_COLUMNS


def with_neighbour(blocked: DataFrame, prefix: str, offset: int) -> DataFrame:
    """Add ``<prefix>_ts``, ``<prefix>_x`` and ``<prefix>_y`` from the sample ``offset`` rows
    earlier in the robot's block. A negative offset looks ahead."""
    window = block_window("robot_id")
    source_cols = {"ts": "timestamp", "x": "x_coord", "y": "y_coord"}
    return blocked.withColumns(
        {
            f"{prefix}_{suffix}": lag(source, offset).over(window)
            for suffix, source in source_cols.items()
        }
    )


def with_step(blocked: DataFrame) -> DataFrame:
    """Add step columns relative to the previous sample in the block, or nulls if there is none."""
    dx = col("x_coord") - col("prev_x")
    dy = col("y_coord") - col("prev_y")
    secs = col("timestamp") - col("prev_ts")
    step_length = length(dx, dy)
    return with_neighbour(blocked, "prev", 1).withColumns(
        {
            "dx": dx,
            "dy": dy,
            "secs": secs,
            "step_length": step_length,
            "speed": try_divide(step_length, secs),
        }
    )


def compute_sample_steps(samples: DataFrame) -> DataFrame:
    """Return each sample with the step from its previous sample, regardless of the time gap."""
    return drop_padding(
        with_step(with_boundary_rows(samples.select(*SAMPLE_COLUMNS), ["robot_id"]))
    )


def build_segments(samples: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive samples of a robot, keyed by the later sample."""
    return compute_sample_steps(samples).filter(isnotnull("prev_ts"))


def compute_tick_steps(samples: DataFrame) -> DataFrame:
    """Return each sample with ``dx``, ``dy`` and ``step_length`` relative to the previous tick.

    These columns are null if the robot has no sample at the previous tick.
    """
    steps = drop_padding(
        with_step(with_margin(samples.select(*SAMPLE_COLUMNS), before=1))
    )
    is_consecutive = col("secs") == 1
    step_cols = [
        when(is_consecutive, col(name)).alias(name)
        for name in ("dx", "dy", "step_length")
    ]
    return steps.select(*SAMPLE_COLUMNS, *step_cols)


def with_earlier_step(blocked: DataFrame) -> DataFrame:
    """Filter to samples that end three consecutive ticks, adding steps ``earlier_d*`` and ``d*``."""
    return (
        with_neighbour(with_step(blocked), "origin", 2)
        .filter(col("timestamp") - col("origin_ts") == 2)
        .withColumns(
            {
                f"earlier_d{axis}": col(f"prev_{axis}") - col(f"origin_{axis}")
                for axis in "xy"
            }
        )
    )


def build_step_pairs(samples: DataFrame) -> DataFrame:
    """Return one row per three samples at consecutive ticks, with both steps between them."""
    return drop_padding(
        with_earlier_step(with_margin(samples.select(*SAMPLE_COLUMNS), before=2))
    )
