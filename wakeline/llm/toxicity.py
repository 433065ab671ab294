"""Score toxicity with a factorization machine over hashed terms.

Unlike a linear model, it can learn pairwise interactions, e.g. that an insult and a mention of a
group are toxic together but harmless separately. Terms are a text's words and their stems, so the
model generalises to unseen inflections of known words.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from wakeline.llm.arrays import to_list_array, lengths_to_offsets, release_memory, mix64
from wakeline.llm.factorization import FactorizationMachine, TrainingConfig
from wakeline.llm.labels import clean_labels
from wakeline.llm.words import Words, deduplicate_per_text, map_texts
from wakeline.plans.joins import with_join_hint
from wakeline.plans.scratch import checkpoint

STEM_BYTES = 5
MAX_TERM_COUNT = 3
TOXICITY_THRESHOLD = 0.5
HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters, broadcast once. Their size is bounded by the model's vocabulary."""

    fields: Broadcast

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as empty."""
        fields = self.fields

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                FactorizationMachine(**fields.value).predict(*_extract_terms(texts))
            )

        return map_texts(predict, "double", text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 10_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents in ``labels`` (doc_id, label).

    The sample has at most ``max_examples`` whole documents and ``max_terms`` terms in total. It is
    stratified so each class gets up to half of ``max_examples``, and the bias is then corrected for
    the sampling rates. Duplicate texts count once. Null ids and null labels are ignored. Unless both
    classes are present, every score is the smoothed positive rate, which is 0.5 with no examples.
    """
    labelled = clean_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = checkpoint(
        labelled.withColumn("draw", pmod(xxhash64("doc_id"), lit(HASH_RANGE)))
    )
    class_counts = dict(labelled.groupBy("label").count().collect())
    sample_rates = [
        min(1.0, max_examples / 2 / class_counts.get(label, 1)) for label in (0, 1)
    ]
    sample_key = col("draw") / HASH_RANGE / lit(sample_rates)[col("label")]
    sampled = labelled.select("doc_id", "label", sample_key.alias("turn")).where(
        col("turn") < 1
    )

    examples = documents.select("doc_id", "text").join(
        with_join_hint(sampled, sampled.count()), "doc_id"
    )
    terms = map_texts(
        lambda texts: to_list_array(*_extract_terms(texts)), "array<int>", "text"
    )
    examples = examples.select(
        "turn", "label", xxhash64("text").alias("copy"), terms.alias("terms")
    )
    model = FactorizationMachine.fit(
        *_collect_training_sample(examples, max_examples, max_terms), config
    )
    release_memory()
    model.bias += math.log(sample_rates[0] / sample_rates[1])
    return ToxicityModel(documents.sparkSession.sparkContext.broadcast(vars(model)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and rows with a null id.

    Other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    return documents.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all columns unchanged."""
    return documents.where(model.score("text") < threshold)


def _collect_training_sample(examples: DataFrame, max_examples: int, max_terms: int):
    """Collect terms, offsets and labels for the first examples by ``turn`` within both limits."""
    examples = checkpoint(examples.withColumn("example", monotonically_increasing_id()))
    index = examples.select(
        "turn", "label", "copy", "example", size("terms").alias("size")
    )
    index = index.orderBy("turn", "copy").limit(max_examples).toArrow().to_pandas()
    index = index[index["size"] <= max_terms].drop_duplicates(["label", "copy"])
    index = index[index["size"].cumsum() <= max_terms]
    example_ids = pa.table({"example": index["example"].to_numpy()})
    selected = examples.join(
        broadcast(examples.sparkSession.createDataFrame(example_ids)), "example"
    )
    sample = selected.orderBy("turn", "copy").select("terms", "label").toArrow()
    offsets = lengths_to_offsets(pc.list_value_length(sample["terms"]).to_numpy())
    return (
        pc.list_flatten(sample["terms"]).to_numpy(),
        offsets,
        sample["label"].to_numpy(),
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.alphanumeric(texts)
    text_indices = words.owners()
    stem_indices = np.flatnonzero(words.lengths > STEM_BYTES)
    hashes = np.concatenate(
        [words.hashes(), mix64(words.beginnings(STEM_BYTES)[stem_indices])]
    )
    text_indices = np.concatenate([text_indices, text_indices[stem_indices]])
    return deduplicate_per_text(hashes, text_indices, len(texts), MAX_TERM_COUNT)
