"""Reference SQL queries for validating job results against a second engine.

They live in each package's `sql` folder, are written for DuckDB and read the input tables as
views. A query declares its dependencies on its first line, e.g. `-- uses: refined_trades`.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build the named query, including all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
