"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.tables import SAMPLE_SCHEMA, Table

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
SAMPLES = Table("samples", SAMPLE_SCHEMA)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using a table definition or a schema string."""
    table = Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(output_dir: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return list(result)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles within the tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None or value != value else (1, value) for value in row
    )
