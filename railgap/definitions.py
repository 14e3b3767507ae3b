"""Reference SQL definitions for validating the jobs in DuckDB on small datasets.

Each ``NAME.sql`` is stored next to its job and favors readability over performance. Its ``-- uses:``
line declares dependencies on other definitions, which it references as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_definition_query(name: str) -> str:
    """Build a self-contained DuckDB query over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
