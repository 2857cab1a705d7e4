"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour readability over performance: they use pairwise joins, unnest every audio frame and recurse.
The tests validate the Spark jobs against them. A statement may select from the input tables, from another
statement, or from a shared step in `steps/`.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query `name`."""
    if _load_sql(name) is None:
        raise KeyError(f"there is no SQL for {name}")
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend every statement and step that `query` depends on as a common table expression."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name not in ctes and (cte_sql := _load_sql(name)):
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(query)
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\n{query}" if ctes else query


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _load_sql(name: str) -> str | None:
    for file in (
        files(__name__) / f"{name}.sql",
        files(__name__) / "steps" / f"{name}.sql",
    ):
        if file.is_file():
            return file.read_text(encoding="utf-8")
    return None
