"""Reference SQL definitions of job results, in the DuckDB dialect.

Each package stores them in its `sql` folder, one file per result. They are written for clarity rather than scale,
and the tests check the Spark output against them. A file declares the statements it depends on in a `-- uses:` line;
the raw extracts must be registered as views.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^\s*-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named statement as self-contained SQL."""
    return prepend_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_ctes(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                    add_dependencies(dependency_sql)
                    ctes[name] = f"{name} AS (\n{dependency_sql})"

    add_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query}\n)"
        if ctes
        else query
    )
