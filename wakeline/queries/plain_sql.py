"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each ``sql/<name>.sql`` is one statement over the input tables. A ``-- uses: a, b`` line declares
dependencies on other files, whose results can then be referenced as tables.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Load each file's SQL statement by name, with its dependencies prepended as CTEs."""
    folders = (SQL_FOLDER, *extra_folders)
    raw_sql = {
        file.stem: file.read_text("utf-8")
        for path in folders
        for file in path.glob("*.sql")
    }

    def inline_dependencies(name: str) -> str:
        uses_match = USES_PATTERN.search(raw_sql[name])
        if not uses_match:
            return raw_sql[name]
        ctes = [
            f"{dep} AS (\n{inline_dependencies(dep)})"
            for dep in uses_match[1].split(", ")
        ]
        return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{raw_sql[name]})\n"

    return {name: inline_dependencies(name) for name in sorted(raw_sql)}
