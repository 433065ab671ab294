"""Forecast a robot's position a few seconds ahead from its last two steps.

The displacement is modelled as a weighted sum of those steps. Both axes share the same two weights,
so the model is independent of the robot's position and heading.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    zeroifnull,
)

from wakeline.functions.geometry import distance, length
from wakeline.functions.speed import MAX_SPEED_CM_PER_SEC
from wakeline.functions.ticks import MINUTE
from wakeline.operators.steps import with_earlier_step
from wakeline.plans.blocks import block_window, drop_padding, with_margin
from wakeline.plans.scratch import spool
from wakeline.sources.tables import SAMPLE_COLUMNS, SAMPLE_KEY

HOLDOUT_PERIOD_MINUTES = 5
STEP_COLUMNS = (("dx", "dy"), ("earlier_dx", "earlier_dy"))
TARGET_OFFSET_COLUMNS = ("ahead_x", "ahead_y")
ACTUAL_COLUMNS = ("actual_x", "actual_y")


@dataclass(frozen=True)
class Forecast:
    """Fitted step weights, holdout predictions, and error metrics for the model and a baseline."""

    weights: tuple[float, ...]
    predictions: DataFrame
    errors: DataFrame


def forecast_positions(
    samples: DataFrame, horizon_secs: int = 5, top_speed: float = MAX_SPEED_CM_PER_SEC
) -> Forecast:
    """Hold out every fifth minute, train on the rest, and predict the holdout examples."""
    examples = _build_examples(samples, horizon_secs)
    is_holdout = pmod("timestamp", lit(HOLDOUT_PERIOD_MINUTES * MINUTE)) < MINUTE
    has_valid_steps = greatest(*map(_offset_length, STEP_COLUMNS)) <= top_speed
    has_valid_target = _offset_length(TARGET_OFFSET_COLUMNS) <= top_speed * horizon_secs
    weights = _fit(examples.filter(~is_holdout & has_valid_steps & has_valid_target))

    predicted = [
        _predict(axis, weights, has_valid_steps, top_speed).alias(f"predicted_{axis}")
        for axis in "xy"
    ]
    holdout = spool(
        examples.filter(is_holdout).select(*SAMPLE_COLUMNS, *ACTUAL_COLUMNS, *predicted)
    )
    errors = holdout.agg(
        count("*").alias("examples"),
        _median_error("predicted_x", "predicted_y").alias("median_error"),
        _median_error("x_coord", "y_coord").alias("median_error_standing_still"),
    )
    columns = (*SAMPLE_KEY, *ACTUAL_COLUMNS, "predicted_x", "predicted_y")
    return Forecast(weights, holdout.select(*columns), errors)


def _build_examples(samples: DataFrame, horizon_secs: int) -> DataFrame:
    """Build examples from samples that have both preceding ticks and one ``horizon_secs`` later."""
    horizon_window = block_window("robot_id").rangeBetween(horizon_secs, horizon_secs)
    padded = with_margin(samples.select(*SAMPLE_COLUMNS), before=2, after=horizon_secs)
    labelled = padded.withColumns(
        {f"actual_{a}": F.max(f"{a}_coord").over(horizon_window) for a in "xy"}
    )
    targets = [
        (col(f"actual_{a}") - col(f"{a}_coord")).alias(f"ahead_{a}") for a in "xy"
    ]
    return (
        drop_padding(with_earlier_step(labelled))
        .filter(isnotnull("actual_x"))
        .select(
            *SAMPLE_COLUMNS,
            *STEP_COLUMNS[0],
            *STEP_COLUMNS[1],
            *ACTUAL_COLUMNS,
            *targets,
        )
    )


def _fit(examples: DataFrame) -> tuple[float, ...]:
    """Fit least-squares weights via the normal equations, computing all six sums in one pass."""
    products = [
        zeroifnull(F.sum(col(ax) * col(bx) + col(ay) * col(by)))
        for ax, ay in STEP_COLUMNS
        for bx, by in (*STEP_COLUMNS, TARGET_OFFSET_COLUMNS)
    ]
    sums = np.array(examples.agg(*products).first()).reshape(len(STEP_COLUMNS), -1)
    return tuple(np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0].tolist())


def _predict(
    axis: str, weights: tuple[float, ...], has_valid_steps: Column, top_speed: float
) -> Column:
    """Extrapolate from valid steps, falling back to the last valid position after an outlier."""
    position, step, earlier_step = map(
        col, (f"{axis}_coord", f"d{axis}", f"earlier_d{axis}")
    )
    return (
        when(has_valid_steps, position + weights[0] * step + weights[1] * earlier_step)
        .when(_offset_length(STEP_COLUMNS[1]) <= top_speed, position - step)
        .otherwise(position)
    )


def _offset_length(offset: tuple[str, str]) -> Column:
    return length(*map(col, offset))


def _median_error(x: str, y: str) -> Column:
    return percentile_approx(distance(x, y, *ACTUAL_COLUMNS), 0.5)
