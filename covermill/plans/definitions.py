"""Load the reference SQL definitions (DuckDB dialect) stored alongside the queries.

They favour clarity and correctness over performance, and share no code with the Spark plans. A file
may begin with `-- uses: a, b` to declare the definitions `a` and `b` as dependencies and query them
as tables.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent
_DEPENDENCY_PREFIX = "-- uses:"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _PACKAGE_DIR.rglob("*.sql"))


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for `name` that reads views named after the input tables."""
    texts: dict[str, str] = {}
    _collect_with_dependencies(name, texts)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in texts.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_with_dependencies(name: str, texts: dict[str, str]) -> None:
    """Add the definition's SQL to `texts` after recursively adding its dependencies."""
    if name in texts:
        return
    path = next(_PACKAGE_DIR.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition of {name}")
    sql = path.read_text(encoding="utf-8").strip()
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            _collect_with_dependencies(dependency.strip(), texts)
    texts[name] = sql
