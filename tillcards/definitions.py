"""Reference SQL for the jobs, used as documentation and to validate their results independently.

Each `sql/<name>.sql` file contains one DuckDB query over the warehouse tables, assuming the default
settings. A query can declare dependencies on other files in its first line, for example
`-- uses: clean_sales, day_targets`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

USES_PREFIX = "-- uses:"


@cache
def definition_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def sql_definition(name: str) -> str:
    """Build a single SQL statement for `name`, with its dependencies as CTEs."""
    queries: dict[str, str] = {}
    _add_with_dependencies(name, queries)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query}\n)" for cte_name, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _add_with_dependencies(name: str, queries: dict[str, str]) -> None:
    """Add a query and its dependencies to `queries` in topological order."""
    query = definition_files()[name].read_text(encoding="utf-8").strip()
    if query.startswith(USES_PREFIX):
        header, query = query.split("\n", 1)
        for dependency in header.removeprefix(USES_PREFIX).split(","):
            _add_with_dependencies(dependency.strip(), queries)
    queries.setdefault(name, query)
