"""Reference SQL queries for validating job results on a second engine (DuckDB).

Each query is stored in the `sql` folder of its job's package and named after the result it computes. Queries
reference staging tables and other queries by name. They are written for readability rather than performance.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the queries that `sql` depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(statements()[name]), name)
        )
    )


def with_shared_relations(sql: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_reference_sql(name: str) -> str:
    return with_shared_relations(statements()[name])
