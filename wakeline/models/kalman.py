"""A forward constant-velocity Kalman filter over each track.

The filter is sequential, but the influence of old samples decays exponentially. Each time block is
therefore filtered independently after a warm-up period. The warm-up length is derived from the
largest reading in the table, so that earlier samples cannot change a result by more than
``NEGLIGIBLE_INFLUENCE_CM``. A long track can be split across as many tasks as it has blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from wakeline.plans.batches import get_group_bounds, flag_group_starts, map_groups
from wakeline.plans.blocks import drop_padding, with_margin
from wakeline.sources.tables import SAMPLE_COLUMNS

BLOCK_KEY = ["robot_id", "block"]
STATE_SCHEMA = (
    "robot_id long, block long, timestamp long,"
    " x_filtered double, y_filtered double, x_velocity double, y_velocity double"
)
NEGLIGIBLE_INFLUENCE_CM = 1e-24
STEPS_TO_STEADY_STATE = 1000


@dataclass(frozen=True)
class KalmanModel:
    """Noise parameters shared by both axes, and the maximum gap before the filter resets."""

    measurement_variance: float = 0.01
    process_noise: float = 0.01
    initial_velocity_variance: float = 1.0
    max_gap_secs: int = 10

    def warm_up_ticks(self, max_coord_cm: float) -> int:
        """Return the warm-up needed for readings up to ``max_coord_cm``, at worst-case spacing."""
        secs = np.arange(1.0, self.max_gap_secs + 1)
        covariance = self._initial_covariance(len(secs))
        for _ in range(STEPS_TO_STEADY_STATE):
            covariance, gain, velocity_gain = self._advance(covariance, secs)
        transition = [
            [1 - gain, (1 - gain) * secs],
            [-velocity_gain, 1 - velocity_gain * secs],
        ]
        decay = np.abs(np.linalg.eigvals(np.moveaxis(transition, 2, 0))).max(axis=1)
        log_weight = math.log(NEGLIGIBLE_INFLUENCE_CM) - math.log1p(max_coord_cm)
        return math.ceil((secs * log_weight / np.log(decay)).max())

    def filter_blocks(self, samples: pd.DataFrame) -> pd.DataFrame:
        """Filter sorted blocks, vectorised across runs, with x and y packed as complex numbers."""
        secs = np.diff(samples["timestamp"].to_numpy(), prepend=0).astype(float)
        first, last = get_group_bounds(
            flag_group_starts(samples, BLOCK_KEY) | (secs > self.max_gap_secs)
        )
        position = samples["x_coord"].to_numpy() + 1j * samples["y_coord"].to_numpy()
        velocity = np.zeros_like(position)

        rows = first
        covariance = self._initial_covariance(len(first))
        while (is_active := rows < last).any():
            if not is_active.all():
                rows = rows[is_active]
                last = last[is_active]
                covariance = covariance[:, is_active]
            prev_rows, rows = rows, rows + 1
            covariance, gain, velocity_gain = self._advance(covariance, secs[rows])
            predicted = position[prev_rows] + secs[rows] * velocity[prev_rows]
            innovation = position[rows] - predicted
            position[rows] = predicted + gain * innovation
            velocity[rows] = velocity[prev_rows] + velocity_gain * innovation

        return samples[[*BLOCK_KEY, "timestamp"]].assign(
            x_filtered=position.real,
            y_filtered=position.imag,
            x_velocity=velocity.real,
            y_velocity=velocity.imag,
        )

    def _initial_covariance(self, count: int) -> np.ndarray:
        """Return rows of position variance, position-velocity covariance and velocity variance."""
        column = [[self.measurement_variance], [0.0], [self.initial_velocity_variance]]
        return np.tile(column, count)

    def _advance(
        self, covariance: np.ndarray, secs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one predict-update step and return the new covariance and both Kalman gains."""
        pos_var, cross_cov, vel_var = covariance
        noise = self.process_noise * secs
        pos_var = pos_var + secs * (2 * cross_cov + secs * (vel_var + noise / 3))
        cross_cov = cross_cov + secs * (vel_var + noise / 2)
        innovation_var = pos_var + self.measurement_variance
        gain = pos_var / innovation_var
        velocity_gain = cross_cov / innovation_var
        updated = [
            pos_var * (1 - gain),
            cross_cov * (1 - gain),
            vel_var + noise - velocity_gain * cross_cov,
        ]
        return np.array(updated), gain, velocity_gain


def filter_tracks(samples: DataFrame, model: KalmanModel = KalmanModel()) -> DataFrame:
    """Estimate position and velocity at every sample, using only current and earlier samples."""
    max_coord = samples.agg(
        F.max(greatest(F.abs("x_coord"), F.abs("y_coord")))
    ).first()[0]
    padded = with_margin(
        samples.select(*SAMPLE_COLUMNS), before=model.warm_up_ticks(max_coord or 0)
    )
    states = map_groups(
        padded, BLOCK_KEY, ["timestamp"], model.filter_blocks, STATE_SCHEMA
    )
    return drop_padding(states).drop("block")
