"""Reference SQL definitions of job results, used to validate the jobs with DuckDB.

Each `.sql` file is stored next to the code it describes and is named after its result. It reads the
input tables by name, plus any other results listed as dependencies in its `-- uses:` line. `a as b`
in that line aliases the result `a` as `b`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_sources() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(reference: str) -> dict[str, str]:
    """Return the SQL for a result and its transitive dependencies, in topological order."""
    name, _, alias = reference.partition(" as ")
    uses_match = re.search(r"^-- uses: (.*)$", _load_sql_sources()[name], re.MULTILINE)
    ctes = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        ctes |= _resolve_dependencies(dependency)
    return ctes | {alias or name: _load_sql_sources()[name]}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_sources())


def build_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
