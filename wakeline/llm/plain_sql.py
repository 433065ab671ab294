"""Corpus queries that can be expressed in plain DuckDB SQL, written for clarity over scale."""

from pathlib import Path

STATEMENTS = {
    file.stem: file.read_text("utf-8")
    for file in (Path(__file__).parent / "sql").glob("*.sql")
}
