"""A per-robot AR(1) motion model: each step is a multiple of the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from wakeline.functions.geometry import squared_length
from wakeline.operators.steps import build_step_pairs


def fit_step_persistence(samples: DataFrame, min_examples: int = 10) -> DataFrame:
    """Return each robot's least-squares coefficient and RMS error, or nulls if it never moved.

    The fit uses step differences to avoid catastrophic cancellation: coefficients are mostly near
    1, where the standard normal equations would subtract two nearly equal sums.
    """
    earlier_x = col("earlier_dx")
    earlier_y = col("earlier_dy")
    change_x = col("dx") - earlier_x
    change_y = col("dy") - earlier_y
    dot_product = F.sum(earlier_x * change_x + earlier_y * change_y)
    slope = try_divide(dot_product, F.sum(squared_length(earlier_x, earlier_y)))
    residual_sum_squares = F.abs(
        F.sum(squared_length(change_x, change_y)) - slope * dot_product
    )
    return (
        build_step_pairs(samples)
        .groupBy("robot_id")
        .agg(
            count("*").alias("examples"),
            (1 + slope).alias("persistence"),
            sqrt(residual_sum_squares / count("*")).alias("rms_error"),
        )
        .filter(col("examples") >= min_examples)
    )
