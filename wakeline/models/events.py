"""Classify event types from robot motion during each interval.

The features for each interval and robot are a normalised histogram of step speeds, which is robust
to a few outliers. A multinomial naive Bayes model learns the distribution for each label.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from wakeline.operators.intervals import join_segments_to_intervals
from wakeline.plans.scratch import checkpoint

TEST_INTERVAL_STRIDE = 4

# Upper bound of the first speed band. The bound doubles with each subsequent band.
SLOWEST_BAND_CM_PER_SEC = 0.025
BAND_COUNT = 8
# Consecutive steps are highly correlated, so every histogram is scaled to this fixed sample size.
EFFECTIVE_STEP_COUNT = 5.0


@dataclass(frozen=True)
class EventClassification:
    """Predictions per interval and robot, test accuracy, and suggestions for unlabelled events."""

    predictions: DataFrame
    accuracy: DataFrame
    suggestions: DataFrame


def classify_events(
    samples: DataFrame, intervals: DataFrame, min_samples: int = 10
) -> EventClassification:
    """Train and test on a 3:1 split of the labelled intervals, and suggest labels for the rest."""
    features = checkpoint(_build_interval_features(samples, intervals, min_samples))
    predicted = _predict(features, features.filter(col("row_role") == "train"))
    is_correct = col("predicted_type").eqNullSafe(col("event_type"))
    accuracy = predicted.filter(col("row_role") == "test").agg(
        count("*").alias("test_rows"), avg(is_correct.cast("double")).alias("accuracy")
    )
    suggestions = (
        predicted.filter(col("row_role") == "unlabelled")
        .groupBy("interval_id", "predicted_type")
        .count()
        .groupBy("interval_id")
        .agg(
            min_by("predicted_type", struct(-col("count"), "predicted_type")),
            F.max("count") / F.sum("count"),
        )
        .toDF("interval_id", "suggested_type", "agreement")
    )
    predictions = predicted.select(
        "interval_id", "robot_id", "row_role", "predicted_type"
    )
    return EventClassification(predictions, accuracy, suggestions)


def _build_interval_features(
    samples: DataFrame, intervals: DataFrame, min_samples: int
) -> DataFrame:
    unclamped_band = ceil(log2(col("speed") / SLOWEST_BAND_CM_PER_SEC))
    band = least(greatest(unclamped_band, lit(0)), lit(BAND_COUNT - 1))
    band_shares = [avg((col("band") == n).cast("double")) for n in range(BAND_COUNT)]
    split = (
        when(coalesce("event_type", lit("")) == "", "unlabelled")
        .when(col("interval_id") % TEST_INTERVAL_STRIDE == 0, "test")
        .otherwise("train")
    )
    return (
        join_segments_to_intervals(samples, intervals)
        .withColumn("band", band)
        .groupBy("interval_id", "robot_id")
        .agg(
            (count("*") + 1).alias("samples"),
            array(*[share * EFFECTIVE_STEP_COUNT for share in band_shares]).alias(
                "bands"
            ),
        )
        .filter(col("samples") >= min_samples)
        .join(
            intervals.select("interval_id", "event_type", split.alias("row_role")),
            "interval_id",
        )
        .withColumn("features", array_to_vector("bands"))
    )


def _predict(features: DataFrame, training: DataFrame) -> DataFrame:
    """Fit the model and add ``predicted_type``, which is null only if ``training`` is empty."""
    indexer = StringIndexer(inputCol="event_type", outputCol="label").fit(training)
    if not indexer.labels:
        return features.withColumn("predicted_type", lit(None).cast("string"))
    model = NaiveBayes(probabilityCol="", rawPredictionCol="").fit(
        indexer.transform(training)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return decoder.transform(model.transform(features))
