"""Tests for commits, upserts and branching in the Parquet store."""

import random

import pytest

from tests.support.frames import assert_same_rows, make_df, write_tables
from wakeline.functions.ticks import BLOCK_TICKS
from wakeline.plans.blocks import rows_in_blocks
from wakeline.sources import store as store_module
from wakeline.sources.store import MissingTableError, Store
from wakeline.sources.tables import Table

NOTES = Table("notes", "topic bigint, text string", key=("topic",))
LOG = Table("log", "entry bigint")
READINGS_SCHEMA = "timestamp bigint, sensor bigint"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


@pytest.fixture
def small_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def make_readings_df(spark, blocks, sensor_fn=lambda block: block):
    return make_df(
        spark,
        READINGS_SCHEMA,
        [(block * BLOCK_TICKS, sensor_fn(block)) for block in blocks],
    )


def read_blocks(store, table, *blocks):
    blocks_df = make_df(store.spark, "block bigint", [(block,) for block in blocks])
    return rows_in_blocks(store.reader(table), blocks_df)


def reopen_store(store):
    return Store(store.spark, store.folder.uri)


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="No table 'notes' in .*a store"):
        store.read(NOTES)
    assert store.read_or_empty(NOTES).count() == 0


def test_failed_transaction_is_rolled_back(spark, store, tmp_path):
    store.replace(LOG, make_df(spark, LOG, [(1,)]))
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.replace(LOG, make_df(spark, LOG, [(2,)]))
        store.upsert(NOTES, make_df(spark, NOTES, [(1, "draft")]))
        store.set_mark("progress", 5)
        assert_same_rows(store.read(LOG), [(2,)])
        assert_same_rows(reopen_store(store).read(LOG), [(1,)])
        raise ZeroDivisionError
    for instance in (store, reopen_store(store)):
        assert_same_rows(instance.read(LOG), [(1,)])
        assert instance.tables == {"log": LOG}
        assert instance.mark("progress") is None
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_stale_writer_cannot_commit(spark, store):
    reopen_store(store).replace(LOG, make_df(spark, LOG, [(1,)]))
    with pytest.raises(FileExistsError):
        store.replace(LOG, make_df(spark, LOG, [(2,)]))
    assert_same_rows(reopen_store(store).read(LOG), [(1,)])


def test_upsert_replaces_all_rows_for_key(spark, store):
    store.replace(
        NOTES, make_df(spark, NOTES, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    )
    delete_keys_df = make_df(spark, "topic bigint", [(1,), (2,)])
    store.upsert(
        NOTES, make_df(spark, NOTES, [(1, "e"), (4, None)]), clear=delete_keys_df
    )
    store.append(NOTES, make_df(spark, NOTES, [(2, "back")]))
    expected = [(1, "e"), (2, "back"), (3, "d"), (4, None)]
    assert_same_rows(reopen_store(store).read(NOTES), expected)
    store.compact(NOTES)
    assert_same_rows(reopen_store(store).read(NOTES), expected)


def test_many_commits_are_merged_into_few_directories(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 3)
    rng = random.Random(5)
    notes = dict.fromkeys(range(8), "first")
    store.replace(NOTES, make_df(spark, NOTES, notes.items()))
    for step in range(10):
        updated_key, deleted_key = rng.sample(range(8), 2)
        notes[updated_key] = f"step {step}"
        notes.pop(deleted_key, None)
        delete_keys_df = make_df(spark, "topic bigint", [(deleted_key,)])
        store.upsert(
            NOTES,
            make_df(spark, NOTES, [(updated_key, notes[updated_key])]),
            clear=delete_keys_df,
        )
        store.append(LOG, make_df(spark, LOG, [(step,)]))

    assert_same_rows(reopen_store(store).read(NOTES), notes.items())
    assert_same_rows(reopen_store(store).read(LOG), [(step,) for step in range(10)])
    assert len({path.rpartition("/")[0] for path in store.read(LOG).inputFiles()}) == 2


@pytest.mark.parametrize("history", [24, 120])
def test_reading_two_blocks_scans_two_files_regardless_of_history(
    spark, store, small_files, history
):
    table = Table("readings", READINGS_SCHEMA, order=("timestamp",))
    last_block = history - 1
    store.append(table, make_readings_df(spark, range(history)))
    actual_df = read_blocks(reopen_store(store), table, 0, last_block)
    assert_same_rows(actual_df, [(0, 0), (last_block * BLOCK_TICKS, last_block)])
    assert len(actual_df.inputFiles()) == 2
    assert_same_rows(read_blocks(store, table, -1, history), [])


def test_file_skipping_excludes_replaced_and_deleted_rows(
    spark, store, small_files, tmp_path
):
    table = Table("readings", READINGS_SCHEMA, key=("timestamp",), order=("timestamp",))
    store.replace(table, make_readings_df(spark, range(40)))
    store.upsert(
        table,
        make_readings_df(spark, range(10, 30), lambda _: -1),
        make_readings_df(spark, [35]),
    )
    branch = Store(spark, tmp_path / "branch")
    branch.branch_from(store, table)
    for instance in (store, branch):
        assert_same_rows(
            read_blocks(instance, table, 0, 20, 35), [(0, 0), (20 * BLOCK_TICKS, -1)]
        )


def test_row_moved_by_upsert_is_removed_from_old_block(spark, store, small_files):
    table = Table("readings", READINGS_SCHEMA, key=("sensor",), order=("timestamp",))
    store.replace(table, make_readings_df(spark, range(24)))
    store.upsert(
        table, make_readings_df(spark, range(100, 124), lambda block: block - 100)
    )
    assert_same_rows(read_blocks(store, table, 0), [])


def test_writes_to_branch_do_not_modify_source(spark, store, tmp_path):
    source = Store(
        spark, write_tables(tmp_path / "plain", {NOTES: [(1, "a"), (2, "b")]})
    )
    store.branch_from(source, NOTES)
    store.upsert(NOTES, make_df(spark, NOTES, [(1, "changed")]))
    store.branch_from(source, NOTES)
    assert_same_rows(reopen_store(store).read(NOTES), [(1, "changed"), (2, "b")])
    assert_same_rows(reopen_store(source).read(NOTES), [(1, "a"), (2, "b")])
