"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

``<query>.sql`` defines one query. ``terms`` holds the common table expressions (CTEs) shared between queries.
The SQL favours readability over speed, and the tests compare the Spark jobs against it.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def build_query_sql(query: str) -> str:
    """Build a query's SQL, prepending the CTEs it depends on directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> str:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            file = _SQL_DIR / "terms" / f"{name}.sql"
            if name not in ctes and file.exists():
                ctes[name] = collect_ctes(file.read_text())
        return sql

    body = collect_ctes((_SQL_DIR / f"{query}.sql").read_text())
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in (ctes | {"result": body}).items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
