"""Independent reference implementations of the jobs, in DuckDB SQL over the input tables.

Each package stores its queries in its ``sql`` folder, one file per relation. A query can reference
any other by file name. The tests compare job output against these queries.
"""

import re
from functools import cache
from pathlib import Path


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


def get_sql_definition(name: str) -> str:
    """Return a self-contained query for ``name``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        statement = _load_statements()[relation]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if has_sql_definition(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = statement

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
