"""Tests that shards are balanced by byte size, ordered by key and have contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, octet_length

from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support.brute_force import read_table_rows
from tests.support.frames import assert_same_rows, collect_rows
from wakeline.llm import queries, sharding


def shard_by_source(df, num_shards):
    columns = col("source"), col("doc_id"), octet_length("text")
    return sharding.assign_shards(df, *columns, num_shards)


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = [(shard, slot) for shard in counts for slot in range(counts[shard])]
    assert_same_rows([(row.shard, row.slot) for row in rows], expected)


def test_documents_are_balanced_across_sixteen_shards(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rows = queries.document_shards(spark, data_dir).collect()
    texts = [
        (row[0], row[1].encode()) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([tuple(row[:4]) for row in rows], expected)
    assert_contiguous_slots(rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(16)]
    assert max(sizes) < 1.05 * min(sizes)


def test_only_hot_key_is_split_across_shards(many_partitions, monkeypatch):
    rng = random.Random(6)
    captured_results = []
    original_balanced_ranges = sharding._balanced_ranges

    def spy_balanced_ranges(keys, wanted):
        captured_results.append(original_balanced_ranges(keys, wanted))
        return captured_results[-1]

    monkeypatch.setattr(sharding, "_balanced_ranges", spy_balanced_ranges)
    keys = ["500"] * 4000 + [str(n // 3) for n in range(8000)]
    input_df = make_documents_df(
        many_partitions, [(n, "x" * rng.randint(1, 99), k) for n, k in enumerate(keys)]
    )
    rows = shard_by_source(input_df, 7).orderBy("shard", "slot").collect()

    assert [row.source for row in rows] == sorted(keys)
    assert_contiguous_slots(rows)
    sizes, shards_by_key = Counter(), defaultdict(set)
    for row in rows:
        sizes[row.shard] += len(row.text)
        shards_by_key[row.source].add(row.shard)
    assert all(abs(sizes[shard] - sizes.total() / 7) < 300 for shard in range(7))
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == ["500"]
    ranges, target_size = captured_results[0]
    assert max(key_range.size for key_range in ranges) <= 2 * target_size
    assert_same_rows(shard_by_source(input_df.repartition(3), 7), map(tuple, rows))


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()[:1], edge_case_rows()], ids=["none", "one", "odd"]
)
def test_assigns_slots_and_preserves_columns_for_edge_case_rows(spark, tmp_path, rows):
    input_df = make_documents_df(spark, rows)
    sharded_df = shard_by_source(input_df, 4)
    assert sharded_df.columns == input_df.columns
    assert_same_rows(sharded_df.drop("shard", "slot"), input_df.drop("shard", "slot"))
    assert_contiguous_slots(sharded_df.collect())

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.schema(sharded_df.schema).parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(*sharded_df.columns), collect_rows(sharded_df))
