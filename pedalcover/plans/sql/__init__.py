"""Simple DuckDB SQL reference implementations of the queries, used for expected results in tests.

Each NAME.sql file contains one SELECT, which may reference input tables and other statements by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def is_defined(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the named SELECT with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text()
    dependencies: dict[str, str] = {}
    for table_name in filter(is_defined, _TABLE_NAME.findall(sql)):
        dependencies.update(_resolve_dependencies(table_name))
    return {**dependencies, name: sql}
