"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each statement lives in the ``sql`` directory of its query's package. It reads the input tables as
views and declares its dependencies on other statements with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
USES_PATTERN = re.compile(r"^-- uses:(.*)\n", re.MULTILINE)


def inline_dependencies(sql: str) -> str:
    """Return a self-contained query with its dependencies inlined as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\w+", " ".join(USES_PATTERN.findall(statement))):
            if name not in dependencies:
                collect_dependencies(
                    body := SQL_FILES[name].read_text(encoding="utf-8")
                )
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} as materialized (\n{body})" for name, body in dependencies.items()
    )
    return (
        USES_PATTERN.sub("", f"with {ctes}\nselect * from (\n{sql})")
        if dependencies
        else sql
    )


def load_statement(name: str) -> str:
    """Load a query's reference SQL with its dependencies inlined."""
    return inline_dependencies(SQL_FILES[name].read_text(encoding="utf-8"))
