"""Load the DuckDB reference queries stored as ``.sql`` files next to the jobs.

The queries are written for clarity rather than scale, and the tests compare job output against
them. A query can select from the input tables and, by file name, from other queries.
"""

import re
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by result name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_check_sql(name: str) -> str:
    """Build one query for the named result over the input views, with its dependencies as CTEs."""
    files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for source in _SOURCE_TABLE_PATTERN.findall(sql):
            if source in files and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
