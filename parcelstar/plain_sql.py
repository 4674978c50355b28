"""Reference implementations of the jobs in plain DuckDB SQL, used to verify and document their results.

Each statement is a ``.sql`` file next to its job and references the input tables by name. A
``-- uses: a, b`` line declares the other SQL files it depends on.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_plain_sql(name: str) -> bool:
    """Return whether a query has a reference SQL statement. Estimates and fitted models have none."""
    return name in _load_statements()


def get_plain_sql(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies resolved."""
    return prepend_dependency_ctes(_load_statements()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "result": statement}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"
