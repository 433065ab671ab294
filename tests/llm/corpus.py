"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import lit

# The operators' internal column names, added to test inputs to check for name collisions.
CONFLICTING_COLUMNS = (
    "key row score label lines places cleaned order size range rank shard slot node block queue "
    "position spans digest kind seeds address payload bytes component first count"
).split()
SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)


def random_words(seed, count):
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def edge_case_rows():
    """Return rows with nulls in each column, empty/blank/long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\r\n ", None),
        (9004, "one", "b"),
        (9005, "ONE\n", None),
        (None, random_text("no id", 30), "a"),
        (None, None, None),
        (9006, random_text("twice", 30), "b"),
        (9006, random_text("twice", 30), "b"),
        (9007, random_text("one id", 30), "c"),
        (9007, random_text("two texts", 30), "c"),
        (9008, random_text("long", 120_000), "c"),
        (9009, "x" * 300_000, "c"),
        (-9010, "Ünïcode 東京 \N{ROBOT FACE} non\xa0breaking \x00 zero", "d"),
    ]


def with_conflicting_columns(df):
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text, source) rows and add the conflicting columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def min_reachable_ids(ids, edges):
    """Return the minimum ID in each node's connected component. Edges are index pairs in `ids`."""
    min_ids = list(ids)
    while pending_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in pending_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids
