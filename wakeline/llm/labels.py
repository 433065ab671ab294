"""Label preparation and the train/test split for the document classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class HoldOut:
    """A deterministic holdout split on ``crc32(doc_id) % folds == remainder``.

    IDs are hashed as strings. Null IDs are never held out.
    """

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether the row's ``doc_id`` is in the holdout set."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_column: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows in the training set."""
        return labels.filter(~self.held_out()).select(
            "doc_id", col(label_column).alias("label")
        )

    def report(self, scores: DataFrame, threshold: float) -> DataFrame:
        """Return scores with a ``held_out`` flag and the ``predicted`` label at ``threshold``."""
        predicted = (col("score") >= threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per non-null ``doc_id``, ignoring values other than 0 and 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds.astype(np.float64)))
