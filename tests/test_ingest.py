"""Test full and incremental loads from CSV files on disk. All file contents are synthetic."""

import math
import random
from collections import defaultdict

import pytest

from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_duckdb_sql,
    write_tables,
)
from tests.support.reading import scans
from wakeline.ingest.dump import DUMP_TABLES, REJECTED_ROWS
from wakeline.ingest.incremental import load_new_files, load_new_lines
from wakeline.ingest.lines import FILE_ERRORS, LOAD_REPORT, REJECTED_LINES
from wakeline.ingest.refresh import refresh
from wakeline.ingest.robots import first_claims
from wakeline.ingest.samples import append_reports, upsert_reports
from wakeline.queries import loading, tracks
from wakeline.queries.plain_sql import load_sql_statements
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    POSITION_REPORTS,
    ROBOTS,
    SAMPLE_COLUMNS,
    TARGET_INTERVALS,
    TRAJECTORIES,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "recording").mkdir()
    return tmp_path / "recording"


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())


def corrupt_checksum(folder, name):
    """Write a mismatched checksum so that every read of the file fails."""
    (folder / f".{name}.crc").write_bytes(b"crc\0" + (512).to_bytes(4, "big") + b"oops")


def read_stored_samples(store):
    return (
        Store(store.spark, store.folder.uri).read(TRAJECTORIES).select(*SAMPLE_COLUMNS)
    )


def assert_contiguous_ids(store):
    ids = sorted(row[0] for row in collect_rows(store.read(TRAJECTORIES)))
    assert ids == list(range(1, len(ids) + 1))


def test_csv_load_with_many_input_splits_matches_archive_load(
    many_partitions, awkward, folder, store
):
    files = defaultdict(list)
    for name, _, line in sorted(brute_force.read_table_rows(awkward, "track_lines")):
        files[name].append(line)
    for name, table in [
        ("robot.csv", "robot_lines"),
        ("target_interval.csv", "interval_lines"),
    ]:
        files[name] = [
            line for _, line in sorted(brute_force.read_table_rows(awkward, table))
        ]
    write_files(
        folder, {name: "\n".join(lines) + "\n" for name, lines in files.items()}
    )

    refresh(store, folder)
    expected = {
        ROBOTS: "load_robots",
        TRAJECTORIES: "load_trajectories",
        TARGET_INTERVALS: "load_intervals",
        REJECTED_LINES: "load_rejects",
        LOAD_REPORT: "load_report",
    }
    for table, name in expected.items():
        assert_same_rows(
            store.read(table), run_duckdb_sql(awkward, load_sql_statements()[name])
        )


def test_rejected_lines_consume_ticks_but_not_keys_or_ids(folder, store):
    files = {
        "robot.csv": '1,A\r\n1,B\r\n2,B\r\n3,A\r\n3,"C, Jr"\r\n\r\n4.0,D\r\n6,',
        "t1.csv": '0,0\n\n1,2,3\nnan,1\n"3","4"\n1e1,-2.5',
        "t5.csv": "1,1",
        "target_interval.csv": "1,2,lost\n5,12,late\nx,3,bad\n9,2,",
    }
    write_files(folder, files)
    refresh(store, folder)

    assert_same_rows(store.read(ROBOTS), [(1, "A"), (2, "B"), (3, "C, Jr"), (6, "")])
    assert_same_rows(
        store.read(TRAJECTORIES),
        [(1, 1, 1, 0, 0), (2, 1, 5, 3, 4), (3, 1, 6, 10, -2.5), (4, 5, 1, 1, 1)],
    )
    assert_same_rows(store.read(TARGET_INTERVALS), [(1, 5, 12, "late"), (2, 9, 2, "")])
    assert_same_rows(
        store.read(LOAD_REPORT),
        [
            ("robot.csv", "loaded", 8, 4, 4),
            ("t1.csv", "loaded", 6, 3, 3),
            ("t5.csv", "loaded", 1, 1, 0),
            ("target_interval.csv", "loaded", 4, 2, 1),
            *[(f"t{robot}.csv", "missing", 0, 0, 0) for robot in (2, 3, 6)],
        ],
    )


def test_refresh_skips_entire_unreadable_file_and_overwrites_previous_load(
    spark, folder, store
):
    store.replace(TRAJECTORIES, make_df(spark, TRAJECTORIES, [(50, 9, 9, 9.0, 9.0)]))
    write_files(
        folder, {"robot.csv": "1,A\n2,B\n", "t1.csv": "1,1\n", "t2.csv": "2,2\n2,3\n"}
    )
    corrupt_checksum(folder, "t2.csv")

    refresh(store, folder)
    assert collect_rows(store.read(TRAJECTORIES)) == [(1, 1, 1, 1, 1)]
    missing = store.read(LOAD_REPORT).filter("status = 'missing'").select("file_name")
    assert_same_rows(missing, [("t2.csv",), ("target_interval.csv",)])


def test_refresh_from_missing_folder_raises_and_preserves_store(spark, folder, store):
    store.replace(ROBOTS, make_df(spark, ROBOTS, [(1, "A")]))
    with pytest.raises(FileNotFoundError):
        refresh(store, folder / "typo")
    assert collect_rows(store.read(ROBOTS)) == [(1, "A")]


@pytest.mark.parametrize("max_task_lines", [60, 10**6])
def test_chained_robot_key_conflicts_are_resolved_in_file_order(spark, max_task_lines):
    rng = random.Random(6)
    robots = [(link // 2, f"chain {(link + 1) // 2}") for link in range(150)]
    robots += [
        (rng.randint(500, 560), f"tangle {rng.randint(0, 60)}") for _ in range(100)
    ]
    robots += [(999, f"one id {n}") for n in range(100)]
    lines = [(line_no, *robot) for line_no, robot in enumerate(robots, start=1)]
    df = make_df(spark, "line_no bigint, robot_id bigint, name string", lines)
    assert_same_rows(
        first_claims(df, max_task_lines), brute_force.deduplicate_first_wins(lines)
    )


def test_interrupted_load_resumes_with_pending_files(spark, folder, store, monkeypatch):
    write_files(
        folder,
        {f"t{robot}.csv": f"{robot},0\nbad\n{robot},2\n" for robot in range(1, 9)},
    )
    original_upsert = store.upsert

    def fail_on_second_batch(table, rows):
        if store.version:
            raise InterruptedError
        return original_upsert(table, rows)

    monkeypatch.setattr(store, "upsert", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        load_new_files(store, folder, waves=2)
    assert 0 < read_stored_samples(store).count() < 16

    store = Store(spark, store.folder.uri)
    assert load_new_files(store, folder, waves=2) == 1
    assert load_new_files(store, folder, waves=2) == 0
    expected = [
        (robot, tick, robot, tick - 1) for robot in range(1, 9) for tick in (1, 3)
    ]
    assert_same_rows(read_stored_samples(store), expected)
    assert store.read(REJECTED_LINES).count() == 8
    assert_contiguous_ids(store)


def test_incremental_load_ingests_lines_appended_after_full_load(folder, store):
    write_files(folder, {"t1.csv": "1,1\n\n", "t2.csv": "2,1\n"})
    refresh(store, folder, [TRAJECTORIES])
    write_files(folder, {"t1.csv": "1,1\n\n1,3\nbad\n", "t3.csv": "3,1\n"})

    assert load_new_lines(store, folder)
    version = store.version
    assert not load_new_lines(store, folder)
    assert store.version == version
    expected = [(1, 1, 1, 1), (1, 3, 1, 3), (2, 1, 2, 1), (3, 1, 3, 1)]
    assert_same_rows(read_stored_samples(store), expected)
    assert ("t1.csv", "loaded", 4, 2, 2) in collect_rows(store.read(LOAD_REPORT))
    assert_contiguous_ids(store)


@pytest.mark.parametrize("merge", [append_reports, upsert_reports])
def test_merging_reports_preserves_ids_and_keys_and_is_idempotent(
    spark, awkward, store, merge
):
    source = Store(spark, awkward)
    store.branch_from(source, TRAJECTORIES)
    assert merge(store, source.read(POSITION_REPORTS)).count() > 0
    merged = collect_rows(store.read(TRAJECTORIES))

    assert (
        len({row[0] for row in merged})
        == len({row[1:3] for row in merged})
        == len(merged)
    )
    assert {row[:3] for row in collect_rows(source.read(TRAJECTORIES))} < {
        row[:3] for row in merged
    }
    assert merge(store, source.read(POSITION_REPORTS)).count() == 0
    assert_same_rows(store.read(TRAJECTORIES), merged)

    added = append_reports(
        store, make_df(spark, POSITION_REPORTS, [(1, 777, 1, 0.0, 0.0, 1)])
    )
    assert collect_rows(added) == [(max(merged)[0] + 1, 777, 1, 0, 0)]


def test_failed_files_are_listed_until_loaded(folder, store):
    write_files(folder, {f"t{robot}.csv": "1,1" for robot in range(1, 41)})
    write_files(folder, {"robot.csv": "1,A\n50,B\n51,C\n", "t51.csv": "\ufeff"})
    for robot in range(2, 41):
        corrupt_checksum(folder, f"t{robot}.csv")
    errors = [(f"t{robot}.csv", robot, "unreadable") for robot in range(2, 41)]
    errors += [(f"t{robot}.csv", robot, "missing") for robot in (50, 51)]
    errors += [("target_interval.csv", None, "missing")]

    refresh(store, folder)
    assert_same_rows(store.read(FILE_ERRORS).drop("message"), errors)
    (folder / ".t2.csv.crc").unlink()
    assert load_new_files(store, folder, waves=1) == 1
    assert load_new_files(store, folder, waves=1) == 0
    assert_same_rows(store.read(FILE_ERRORS).drop("message"), errors[1:])
    assert_same_rows(read_stored_samples(store), [(1, 1, 1, 1), (2, 1, 1, 1)])


def test_partial_loads_and_reports_preserve_progress_and_quarantine(
    spark, folder, store
):
    write_files(folder, {"robot.csv": "1,A\nbad\n", "t1.csv": "1,1\nbad\n"})
    args = spark, str(folder), store.folder.uri
    loading.full_refresh(*args)
    write_files(folder, {"robot.csv": "worse\n1,A\n", "t2.csv": "2,1\nbad\n"})
    for command in (loading.load_robots, loading.load_report, loading.load_rejects):
        command(*args)

    store = Store(spark, store.folder.uri)
    assert load_new_files(store, folder) == 1
    assert_same_rows(read_stored_samples(store), [(1, 1, 1, 1), (2, 1, 2, 1)])
    quarantined = store.read(REJECTED_LINES).select("file_name", "raw")
    assert_same_rows(
        quarantined, [("robot.csv", "worse"), ("t1.csv", "bad"), ("t2.csv", "bad")]
    )


def test_line_is_rejected_as_duplicate_if_report_has_same_tick(spark, folder, store):
    append_reports(store, make_df(spark, POSITION_REPORTS, [(1, 2, 2, 9.0, 9.0, 1)]))
    write_files(folder, {"t2.csv": "2,1\n2,2\n2,3\n"})
    load_new_lines(store, folder)
    assert_same_rows(
        store.read(TRAJECTORIES), [(1, 2, 2, 9, 9), (2, 2, 1, 2, 1), (3, 2, 3, 2, 3)]
    )
    assert collect_rows(store.read(REJECTED_LINES)) == [
        ("t2.csv", 2, "2,2", "duplicate")
    ]
    assert collect_rows(store.read(LOAD_REPORT)) == [("t2.csv", "loaded", 3, 2, 1)]


def test_incremental_load_of_partial_lines_matches_full_load(
    spark, folder, store, tmp_path
):
    complete_files = {
        "t1.csv": "3,125\n4,4",
        "t2.csv": "3,-1\n",
        "t3.csv": "3,1,2\n",
        "t4.csv": "3,1\r\n5,5\n",
    }
    complete_files |= {"t5.csv": "bad\n"}
    write_files(folder, {name: text[:3] for name, text in complete_files.items()})
    refresh(store, folder, [TRAJECTORIES])
    write_files(folder, complete_files)
    assert load_new_lines(store, folder)

    full_load_store = Store(spark, tmp_path / "at once")
    refresh(full_load_store, folder, [TRAJECTORIES])
    assert (1, 1, 3, 125) in collect_rows(read_stored_samples(store))
    assert_same_rows(read_stored_samples(store), read_stored_samples(full_load_store))
    for table in (REJECTED_LINES, LOAD_REPORT):
        assert_same_rows(store.read(table), full_load_store.read(table))


@pytest.mark.parametrize(
    "load",
    [refresh, lambda *args: load_new_files(*args, waves=3)],
    ids=["whole", "in waves"],
)
def test_files_are_scanned_twice_then_skipped_while_unchanged(
    spark, folder, store, load
):
    write_files(folder, {f"t{robot}.csv": "1,1\n" * 100 for robot in range(1, 13)})
    with scans(spark) as initial_scans:
        load(store, folder)
    with scans(spark) as incremental_scans:
        assert not load_new_lines(store, folder)
    assert (initial_scans["text"], incremental_scans["text"]) == (2 * 1200, 0)


def validate_dump_rows(table, rows):
    """Validate the rows of one dump table in order, and return the outcomes and the stored rows."""
    seen_keys, outcomes, stored = set(), [], []
    for row_id, *values in sorted(rows, key=lambda row: row[0]):
        required = {
            ROBOTS: values,
            TRAJECTORIES: values[1:],
            TARGET_INTERVALS: values[1:3],
        }[table]
        keys = {
            values[0],
            None if table == TARGET_INTERVALS else tuple(values[1:3]),
        } - {None}
        if None in required:
            outcome = "missing"
        elif table == TRAJECTORIES and not all(map(math.isfinite, values[3:])):
            outcome = "not_finite"
        elif keys & seen_keys:
            outcome = "duplicate"
        else:
            outcome = "stored"
            seen_keys |= keys
            stored.append(tuple(values))
        outcomes.append((table.name, row_id, outcome))
    return outcomes, stored


@pytest.mark.parametrize("kind", ["recorded", "extreme"])
def test_restore_dump_matches_row_by_row_inserts(
    spark, recorded, store, tmp_path, kind
):
    extreme = dict.fromkeys(DUMP_TABLES.values(), [])
    extreme[DUMP_TABLES[TARGET_INTERVALS]] = [
        (1, 2**63 - 1, 2, 1, None),
        (2, None, 1, 2, ""),
        (3, 1, 1, 1, ""),
    ]
    dump = recorded if kind == "recorded" else write_tables(tmp_path / "dump", extreme)
    outcomes = loading.restore_dump(spark, dump, store.folder.uri)

    store, expected = Store(spark, store.folder.uri), []
    for table, source in DUMP_TABLES.items():
        table_outcomes, stored = validate_dump_rows(
            table, brute_force.read_table_rows(dump, source.name)
        )
        restored = collect_rows(store.read(table))
        assert_same_rows([row[1:] for row in restored], [row[1:] for row in stored])
        assert {row for row in stored if row[0] is not None} <= set(restored)
        expected += table_outcomes
    assert_same_rows(outcomes, expected)
    rejected = [row for row in expected if row[2] != "stored"]
    assert_same_rows(store.read(REJECTED_ROWS).drop("content"), rejected)
    audit = collect_rows(tracks.constraint_audit(spark, store.folder.uri))
    assert {rule for _, rule, violations in audit if violations} <= {"registered robot"}
