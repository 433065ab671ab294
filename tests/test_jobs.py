"""Test job outputs, ad hoc SQL and the CLI."""

import csv

import pytest

from tests.support.frames import (
    assert_same_rows,
    collect_rows,
    run_duckdb_sql,
    write_tables,
)
from wakeline.cli import main
from wakeline.ingest.samples import upsert_reports
from wakeline.jobs.adhoc import StatementError, run_sql
from wakeline.jobs.analysis import publish_speed_report, report_extents, run_analysis
from wakeline.jobs.speed_table import CURRENT_SPEEDS, SpeedTable, add_late_reports
from wakeline.queries import tracks
from wakeline.queries.plain_sql import load_sql_statements
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    CORE_TABLES,
    POSITION_REPORTS,
    ROBOTS,
    TARGET_INTERVALS,
    TRAJECTORIES,
)


@pytest.fixture
def source(spark, awkward):
    return Store(spark, awkward)


@pytest.fixture
def results(spark, tmp_path):
    return Store(spark, tmp_path / "results")


def test_report_extents_writes_one_table_per_axis(source, results):
    extents = collect_rows(report_extents(source, results))
    assert collect_rows(results.read(results.tables["x_extents"])) == [
        row[:3] for row in extents
    ]
    assert collect_rows(results.read(results.tables["y_extents"])) == [
        (r[0], *r[3:]) for r in extents
    ]


def test_rerunning_analysis_overwrites_previous_results(awkward, source, results):
    assert (
        run_analysis(source, results, "Vexmoor", "nobody", slow_below=0).first()[:4]
        == (0,) * 4
    )
    run_analysis(source, results, "Vexmoor", "Quillop")
    assert sorted(results.tables) == [
        "close_duration",
        "close_regions",
        "interval_speeds",
    ]
    for name, table in results.tables.items():
        assert_same_rows(
            results.read(table), run_duckdb_sql(awkward, load_sql_statements()[name])
        )


def test_speed_report_preserves_order_and_special_chars(
    many_partitions, awkward, source, tmp_path
):
    publish_speed_report(source, tmp_path / "report")
    parts = sorted((tmp_path / "report").glob("*.csv"))
    lines = [
        line for part in parts for line in part.read_text("utf-8").splitlines()[1:]
    ]
    expected = collect_rows(
        run_duckdb_sql(awkward, load_sql_statements()["speed_report"])
    )
    assert len(parts) > 1
    assert list(csv.reader(lines)) == [
        [value or "" for value in row] for row in expected
    ]


def test_incremental_speed_table_matches_full_rebuild(spark, source, results, tmp_path):
    results.branch_from(source, *CORE_TABLES)
    reports = source.read(POSITION_REPORTS)
    add_late_reports(results, reports.filter("received_time < 0"))
    upsert_reports(results, reports.filter("robot_id = 7"))
    for predicate in ("received_time < 100", "received_time >= 100"):
        add_late_reports(results, reports.filter(predicate))
    rebuilt = Store(spark, tmp_path / "afresh")
    SpeedTable(rebuilt, *source.read_all(ROBOTS, TARGET_INTERVALS)).build(
        results.read(TRAJECTORIES)
    )
    assert_same_rows(results.read(CURRENT_SPEEDS), rebuilt.read(CURRENT_SPEEDS))


def test_bound_parameters_are_treated_as_literals(spark, awkward, source):
    statement = (
        "WITH hit AS (SELECT * FROM robots WHERE name = ?) SELECT robot_id + ? FROM hit"
    )
    assert collect_rows(run_sql(source, statement, ['Comma, "quoted"', 100])) == [
        (121,)
    ]
    # Synthetic SQL injection attempt.
    injection = "x' OR name = 'Vexmoor"
    assert collect_rows(tracks.sql_with_parameters(spark, awkward, injection)) == [
        (None, None)
    ]


def test_parameters_bind_in_order_and_ignore_quoted_placeholders(source):
    statement = r"SELECT ?, '\'?', ? AS `?`, /* ? */ ?, ?, ?, ? -- ?"
    assert collect_rows(run_sql(source, statement, [*range(5), "\\'"])) == [
        (0, "'?", 1, 2, 3, 4, "\\'")
    ]


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT colour FROM robots", "SELECT ?"]
)
def test_invalid_sql_raises_statement_error(source, statement):
    with pytest.raises(StatementError):
        run_sql(source, statement)


def test_cli_end_to_end(spark, tmp_path, capsys):
    files = {"robot.csv": "1,A\n2,B\n", "t1.csv": "0,0\n", "t2.csv": "1,0\n1,0\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    recording = str(tmp_path)
    store = str(tmp_path / "store")
    save_path = str(tmp_path / "saved")

    assert main(["full_refresh", recording, "--output", store]) == 0
    (tmp_path / "t1.csv").write_text("0,0\n0,0\n")
    assert main(["load_new_lines", recording, store]) == 0
    assert main(["compact", store]) == 0
    pair_args = ["--first", "A", "--second", "B", "--threshold", "1.5"]
    assert main(["close_duration", store, *pair_args, "--save", save_path]) == 0
    assert collect_rows(spark.read.parquet(save_path)) == [(2,)]

    capsys.readouterr()
    statement = "SELECT status FROM load_report WHERE file_name = ?"
    assert main(["sql", store, statement, "--values", "target_interval.csv"]) == 0
    assert "missing" in capsys.readouterr().out


def test_cli_reports_error_for_missing_store(spark, tmp_path, capsys):
    assert main(["extent_report", str(tmp_path / "nowhere")]) == 1
    assert "No table 'trajectories'" in capsys.readouterr().err


def test_sql_cannot_access_tables_from_previous_store(source, results):
    assert run_sql(source, "SELECT * FROM target_intervals").count()
    results.branch_from(source, ROBOTS)
    with pytest.raises(StatementError, match="target_intervals"):
        run_sql(results, "SELECT * FROM target_intervals")


def test_sql_script_binds_types_saves_results_and_continues_on_error(
    spark, awkward, tmp_path
):
    statements = ["SELECT least(?, ?), least(?, ?), ? / 2", "integer:100", "integer:9"]
    statements += [
        "text:100",
        "text:9",
        "real:1.5",
        "SELECT 1 / 0",
        "SELECT ?",
        "integer:one",
    ]
    statements += [
        "DROP VIEW robots",
        "SELECT name, name, NULL FROM robots WHERE false",
    ]
    output = str(tmp_path / "results")
    save_path = str(tmp_path / "outcomes")
    assert (
        main(
            [
                "sql_script",
                awkward,
                output,
                "--save",
                save_path,
                "--statements",
                *statements,
            ]
        )
        == 0
    )

    outcomes = sorted(collect_rows(spark.read.parquet(save_path)))
    assert [row[1] for row in outcomes] == ["rows", "error", "error", "error", "empty"]
    assert "DIVIDE_BY_ZERO" in outcomes[1][3]
    assert collect_rows(spark.read.parquet(f"{output}/statement_1")) == [
        (9, "100", 0.75)
    ]
    assert main(["sql_script", str(tmp_path / "nowhere"), str(tmp_path / "more")]) == 1
