"""Single-node reference SQL for each query.

The statements are in the ``sql`` directory next to each package's queries. They target DuckDB,
assume the default report date and are not optimized for scale. They serve as an independent check
of the Spark implementations and as a concise specification of each result.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all SQL statements, including intermediate ones with no matching query."""
    return list(_find_sql_files())


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies resolved, ready to run against the input tables."""
    return complete(f"SELECT * FROM {name}")


def complete(query: str) -> str:
    """Prepend a query's direct and transitive statement dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _find_sql_files() and name not in ctes:
                cte_sql = _find_sql_files()[name].read_text(encoding="utf-8")
                add_dependencies(cte_sql)
                ctes[name] = cte_sql

    add_dependencies(query)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\n{query}"
    )
