"""CLI that exposes each query or command as a subcommand, with its parameters as arguments."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wakeline.ingest import incremental
from wakeline.ingest.lines import LOAD_REPORT
from wakeline.jobs.adhoc import (
    StatementError,
    parse_script,
    run_script,
    run_sql,
    parse_typed_value,
)
from wakeline.queries.catalog import get_all_queries
from wakeline.session import build_session
from wakeline.sources.store import MissingTableError, Store
from wakeline.streaming.sink import RestartError

USER_ERRORS = (
    MissingTableError,
    RestartError,
    StatementError,
    AnalysisException,
    OSError,
)


def load_new_files(
    spark: SparkSession, recording: str, store: str, waves: int = 16
) -> DataFrame:
    """Load track files that are not yet in the store, resuming any interrupted load."""
    target_store = Store(spark, store)
    incremental.load_new_files(target_store, recording, waves)
    return target_store.read_or_empty(LOAD_REPORT)


def load_new_lines(spark: SparkSession, recording: str, store: str) -> DataFrame:
    """Load lines appended to the track files since the last run."""
    target_store = Store(spark, store)
    incremental.load_new_lines(target_store, recording)
    return target_store.read_or_empty(LOAD_REPORT)


def sql(
    spark: SparkSession, store: str, statement: str, values: Sequence[str] = ()
) -> DataFrame:
    """Run ad hoc SQL against a store, binding the values to ? placeholders in order.

    Write a value as integer:7, real:0.5 or text:anything. Untyped values are treated as text.
    """
    return run_sql(
        Store(spark, store), statement, [parse_typed_value(value) for value in values]
    )


def sql_script(
    spark: SparkSession, store: str, output: str, statements: Sequence[str] = ()
) -> DataFrame:
    """Run multiple statements, saving each result to a new directory and continuing on errors.

    Follow each statement with its parameters, written as integer:7, real:0.5 or text:anything.
    """
    return run_script(Store(spark, store), parse_script(statements), output)


def compact(spark: SparkSession, store: str) -> None:
    """Compact and sort each keyed or ordered table in a store to speed up reads."""
    target_store = Store(spark, store)
    for table in target_store.tables.values():
        if table.key or table.order:
            target_store.compact(table)


COMMANDS = (
    load_new_files,
    load_new_lines,
    sql,
    sql_script,
    compact,
    *get_all_queries().values(),
)


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> int:
    """Run one subcommand, show or save its result, and return the exit status."""
    options = vars(_build_parser(commands).parse_args(argv))
    command, save_path, num_rows = (
        options.pop(name) for name in ("command", "save", "rows")
    )
    try:
        result_df = command(build_session(), **options)
        if result_df is not None and save_path:
            result_df.write.parquet(save_path)
        elif result_df is not None:
            result_df.show(num_rows, truncate=False)
    except USER_ERRORS as error:
        print(f"wakeline: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(commands: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=docstring.splitlines()[0], description=docstring
        )
        _add_parameters(subparser, command)
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: 20)"
        )
        subparser.set_defaults(command=command)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add required parameters as positional arguments and those with defaults as options."""
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        default = parameter.default
        flag = f"--{name.replace('_', '-')}"
        if default is parameter.empty:
            parser.add_argument(name)
        elif isinstance(default, tuple):
            parser.add_argument(flag, nargs="*", default=default)
        else:
            arg_type = (
                get_args(parameter.annotation)[0] if default is None else type(default)
            )
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
