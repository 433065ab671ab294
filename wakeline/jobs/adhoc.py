"""Ad hoc SQL over the stored tables, as a single statement or a multi-statement script."""

import re
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.sources.folder import Folder, Location
from wakeline.sources.store import MissingTableError, Store
from wakeline.sources.tables import CORE_TABLES, Table

PARAMETER_TYPES = {"integer": int, "real": float, "text": str}
OUTCOME_SCHEMA = "statement_no bigint, status string, row_count bigint, message string"
QUOTED_OR_PLACEHOLDER = re.compile(
    r"""\br'[^']*'|\br"[^"]*"|(['"])(?:\\.|(?!\1)[^\\])*\1|`[^`]*`|--[^\n]*|/\*.*?\*/|\?""",
    re.IGNORECASE | re.DOTALL,
)


class StatementError(ValueError):
    """Raised when a statement cannot be parsed, resolved or bound to its parameters."""


class Statement(NamedTuple):
    """SQL text and one parameter per ``?`` placeholder, in ``parse_typed_value`` format."""

    text: str
    parameters: list[str]


def parse_typed_value(argument: str) -> int | float | str:
    """Parse ``integer:7``, ``real:0.5`` or ``text:anything``. Values with no type prefix are text."""
    if not _has_type_prefix(argument):
        return argument
    type_name, _, text = argument.partition(":")
    try:
        value = PARAMETER_TYPES[type_name](text)
    except ValueError:
        raise StatementError(f"'{text}' is no {type_name}.") from None
    if type_name == "integer" and not -(1 << 63) <= value < 1 << 63:
        raise StatementError(f"{text} does not fit into 64 bits.")
    return value


def parse_script(arguments: Iterable[str]) -> list[Statement]:
    """Parse command-line arguments in which each statement is followed by its typed parameters."""
    script: list[Statement] = []
    for argument in arguments:
        if script and _has_type_prefix(argument):
            script[-1].parameters.append(argument)
        else:
            script.append(Statement(argument, []))
    return script


def run_sql(
    store: Store, statement: str, parameters: Sequence[object] = ()
) -> DataFrame:
    """Run Spark SQL with the store's tables registered as temporary views of the same name.

    The statement runs in an isolated session, so it cannot see other stores' tables or leak session
    state. Each ``?`` is bound to the next parameter; quotes or SQL in a parameter are literal text.
    """
    session = _new_isolated_session(store.spark)
    session_store = store.in_session(session)
    for table in _list_tables(store):
        session_store.read(table).createTempView(table.name)
    try:
        named_parameters = {
            f"p{index}": value for index, value in enumerate(parameters, start=1)
        }
        return session.sql(_with_named_placeholders(statement), args=named_parameters)
    except AnalysisException as error:
        raise StatementError(error.getMessage()) from error


def run_script(
    store: Store, script: Sequence[Statement], output: Location
) -> DataFrame:
    """Write each statement's result to ``statement_<n>`` in a new folder and return the statuses.

    The status is ``rows``, ``empty`` or ``error``. A failed statement does not stop the others.
    """
    _list_tables(store)
    output_folder = Folder(store.spark, output)
    if output_folder.names_in("."):
        raise FileExistsError(f"{output_folder.uri} is not empty.")

    def run_statement(statement_no: int, statement: Statement) -> tuple:
        path = output_folder.path(f"statement_{statement_no}")
        try:
            values = [
                parse_typed_value(parameter) for parameter in statement.parameters
            ]
            result = _make_parquet_compatible(run_sql(store, statement.text, values))
            result.write.parquet(path)
        except (StatementError, PySparkException, Py4JJavaError) as error:
            return (
                statement_no,
                "error",
                None,
                str(getattr(error, "java_exception", error)).strip(),
            )
        row_count = store.spark.read.schema(result.schema).parquet(path).count()
        return statement_no, "rows" if row_count else "empty", row_count, None

    outcomes = [
        run_statement(number, statement)
        for number, statement in enumerate(script, start=1)
    ]
    return store.spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def _with_named_placeholders(statement: str) -> str:
    """Replace ``?`` with named placeholders, as Spark 4.1 misbinds more than four positional ones."""
    counter = count(1)
    return QUOTED_OR_PLACEHOLDER.sub(
        lambda m: f" :p{next(counter)} " if m[0] == "?" else m[0], statement
    )


def _has_type_prefix(argument: str) -> bool:
    return argument.startswith(tuple(f"{type_name}:" for type_name in PARAMETER_TYPES))


def _list_tables(store: Store) -> list[Table]:
    tables_by_name = {
        table.name: table for table in CORE_TABLES if store.has(table)
    } | store.tables
    if not tables_by_name:
        raise MissingTableError(
            f"No tables in {store.folder.uri}. Load a recording into it first."
        )
    return list(tables_by_name.values())


def _new_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but no temporary views."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Rename duplicate columns and cast void columns to string, since Parquet supports neither."""
    unique_names: list[str] = []
    for name in df.columns:
        while name.lower() in map(str.lower, unique_names):
            name += "_"
        unique_names.append(name)
    df = df.toDF(*unique_names)
    return df.withColumns(
        {
            column: lit(None).cast("string")
            for column, dtype in df.dtypes
            if dtype == "void"
        }
    )
