"""Motion features per robot and minute, used for clustering and anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    try_divide,
    zeroifnull,
)

from wakeline.functions.geometry import length
from wakeline.functions.ticks import MINUTE, period_start
from wakeline.operators.steps import with_step
from wakeline.sources.tables import SAMPLE_COLUMNS

MINUTE_KEY = ["robot_id", "minute_start"]


def compute_minute_features(samples: DataFrame, min_samples: int = 30) -> DataFrame:
    """Compute ``avg_speed``, ``straightness`` and ``top_speed`` per robot and minute.

    Minutes with fewer than ``min_samples`` samples are dropped. Straightness is net displacement
    divided by path length, or 0 if the robot did not move.
    """
    minutes = samples.select(
        *SAMPLE_COLUMNS, period_start("timestamp", MINUTE).alias("block")
    )
    displacement = [
        max_by(c, "timestamp") - min_by(c, "timestamp") for c in ("x_coord", "y_coord")
    ]
    path_length = F.sum("step_length")
    return (
        with_step(minutes)
        .groupBy("robot_id", col("block").alias("minute_start"))
        .agg(
            count("*").alias("samples"),
            try_divide(path_length, F.sum("secs")).alias("avg_speed"),
            zeroifnull(try_divide(length(*displacement), path_length)).alias(
                "straightness"
            ),
            F.max("speed").alias("top_speed"),
        )
        .filter((col("samples") >= min_samples) & isnotnull("avg_speed"))
        .drop("samples")
    )
