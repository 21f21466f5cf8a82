"""Simple DuckDB SQL reference implementations of the exact reports, used to compute expected results in tests."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text()
