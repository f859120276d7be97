"""Reference SQL for the reports, used to validate them on an independent engine (DuckDB).

Each statement is a ``.sql`` file next to the code that computes the same result. It reads the
source tables by name, may select from another statement by that file's name, and uses ``$name``
placeholders for parameters.
"""

import re
from functools import cache
from pathlib import Path
from string import Template


def get_sql_definition(name: str, **parameters: object) -> str:
    """Render ``<name>.sql`` as a self-contained statement."""
    return render_sql(_load_statements()[name], **parameters)


def render_sql(statement: str, **parameters: object) -> str:
    """Prepend a statement's dependencies as CTEs and substitute the parameters."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    )
    full_statement = (
        f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
    return Template(full_statement).substitute(parameters)


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement)
        if name in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
