"""Reference SQL for the queries, run by DuckDB against the source tables.

Each statement favors simplicity over scalability, and the tests compare Spark's results against
it. Statements live in the ``sql`` directory next to their query and can reference the shared
definitions in ``models/sql`` as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "models" / "sql"


def list_sql_specs() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_find_statement_paths())


def load_sql_spec(name: str) -> str:
    """Load a query's reference SQL, including the shared definitions it depends on."""
    return with_shared_definitions(_find_statement_paths()[name].read_text().strip())


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions that `statement` depends on as CTEs."""
    definitions = _collect_definitions(statement, {})
    if not definitions:
        return statement
    ctes = ",\n".join(f"{model} AS (\n{sql}\n)" for model, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _find_statement_paths() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path.parent != _SHARED_SQL_DIR
    }


def _collect_definitions(statement: str, definitions: dict[str, str]) -> dict[str, str]:
    """Recursively add the shared SQL used by `statement` to `definitions`, dependencies first."""
    for path in sorted(_SHARED_SQL_DIR.glob("*.sql")):
        if path.stem not in definitions and re.search(
            rf"\b(FROM|JOIN) {path.stem}\b", statement
        ):
            sql = path.read_text().strip()
            _collect_definitions(sql, definitions)
            definitions[path.stem] = sql
    return definitions
