"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the labels and benchmark tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.boilerplate import remove_boilerplate
from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.queries import build_chunk_manifest, read_table, train_toxicity_model
from wakeline.llm.toxicity import drop_toxic
from wakeline.plans.scratch import spool


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Scores depend only on text (null counts as empty), so null IDs and duplicate rows are safe.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, keeping rows even if their text becomes empty.

    Identical texts count as one source, so exact duplicates retain their non-boilerplate lines
    for the next stage.
    """
    return remove_boilerplate(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null ID are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage, regardless of ID. Rows without text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunk manifest for packing all documents into 4096-token sequences.

    A document without text contributes only the EOS token.
    """
    return build_chunk_manifest(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
