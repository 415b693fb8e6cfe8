"""DuckDB reference SQL used to verify query results in tests.

Each file in ``sql/`` contains one SELECT, written for clarity rather than speed. A
``-- uses: a, b`` directive makes ``a.sql`` and ``b.sql`` available to it as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_crosscheck_sql(name: str) -> str:
    """Load the reference SQL for a query's default parameters, with its dependencies as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = (_SQL_DIR / f"{table}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in cte_bodies:
                    add_cte(dependency)
        cte_bodies[table] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{body})" for table, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
