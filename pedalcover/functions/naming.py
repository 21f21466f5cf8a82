"""Build columns from SQL expression strings, which the package uses for most aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword argument name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
