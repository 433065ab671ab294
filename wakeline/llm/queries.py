"""Corpus operators with their production settings, applied to a directory of Parquet tables.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic: binary labels for a subset of the documents
benchmark   item_id, text
pages       page_id, url, html
embeddings  vec_id, embedding
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from wakeline.llm import (
    archive,
    boilerplate,
    decontamination,
    embeddings,
    near_duplicates,
    packing,
    quality,
    sanitisation,
    sharding,
    toxicity,
    warc,
)
from wakeline.llm.identifiers import KINDS
from wakeline.llm.labels import HoldOut
from wakeline.llm.minhash import Similarity
from wakeline.plans.scratch import checkpoint, new_temp_path, temporary_spools

QUALITY_SPLIT = HoldOut(folds=4, remainder=2)
TOXICITY_SPLIT = HoldOut(folds=5, remainder=0)
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = TOXICITY_SPLIT.training_labels(
        read_table(spark, data_dir, "labels"), "toxic"
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_chunk_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per chunk, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.pack_documents(documents, tokenizer_file, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark passage, with the matched item and position."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlaps(documents, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, training with a 25% holdout."""
    labels = QUALITY_SPLIT.training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )
    scores = quality.score_quality(read_table(spark, data_dir, "documents"), labels)
    return QUALITY_SPLIT.report(scores, QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 4096-token sequences with the same data mixture."""
    return build_chunk_manifest(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, training with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(documents, train_toxicity_model(spark, data_dir))
    return TOXICITY_SPLIT.report(scores, toxicity.TOXICITY_THRESHOLD)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document's text."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return boilerplate.remove_boilerplate(documents, count_as="removed_lines").drop(
        "source"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with a word-bigram Jaccard similarity of at least 0.8."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        documents, Similarity(shingle_words=2, percent=80)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and degree, linking pairs with cosine similarity >= 0.95."""
    return embeddings.embedding_groups(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, identifier span hash and all PII spans."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    identifier_spans = concat(*map(format_spans, KINDS))
    return sanitisation.find_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[size(format_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(array_join(identifier_spans, ","), 256).alias("base_sha256"),
        array_join(
            concat(identifier_spans, format_spans(sanitisation.TERM)), ","
        ).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, rebuild WARC files from the archive, and summarise their contents."""
    with temporary_spools():
        archive_dir = new_temp_path(spark, "archives")
        archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
        warc.write_warc_files(
            archive.restore_records(spark, archive_dir), f"{archive_dir}/warc"
        )
        return archive.describe_pages(
            warc.read_warc_files(spark, f"{archive_dir}/warc")
        )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    text = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    columns = col("text_hash"), col("doc_id"), col("size")
    return sharding.assign_shards(
        checkpoint(doc_metadata), *columns, NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
