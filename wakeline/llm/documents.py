"""Helpers for joining text-processing results back to the original document rows.

Ids may be null or duplicated, and a caller's other columns may have any name. Rows are therefore
joined on both id and text, and are packed into a struct to avoid column name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, xxhash64

from wakeline.plans.joins import with_join_hint


def document_key() -> Column:
    """Build the non-null join ``key``, equal for rows with the same ``doc_id`` and ``text``."""
    text_hash = xxhash64(col("text").isNull(), "text")
    return struct(col("doc_id").alias("doc_id"), text_hash.alias("text_hash")).alias(
        "key"
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's ``key`` and all its columns packed into a ``row`` struct."""
    return documents.select(document_key(), struct("*").alias("row"))


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join documents against ``keys``. This counts ``keys``, so checkpoint it first."""
    excluded_keys = with_join_hint(keys.select("key"), keys.count())
    return (
        to_keyed_rows(documents).join(excluded_keys, "key", "left_anti").select("row.*")
    )


def unpack_rows(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing or adding those in ``overrides``."""
    columns = {
        name: col("row")[name] for name in rows.schema["row"].dataType.names
    } | overrides
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def replace_text(rows: DataFrame, text: Column, **overrides: Column) -> DataFrame:
    """Apply ``unpack_rows`` with a new ``text``, updating ``n_chars`` if present."""
    if "n_chars" in rows.schema["row"].dataType.names:
        overrides["n_chars"] = length("new_text").cast("long")
    return unpack_rows(
        rows.withColumn("new_text", text), text=col("new_text"), **overrides
    )
