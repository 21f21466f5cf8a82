"""Add expensive columns without repeated evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like withColumns, but evaluate each expression only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    comparison, which would parse the same text several times. A generator blocks this pushdown.
    Filters on the other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    values = F.struct(
        *(column.alias(f"_new_{name}") for name, column in columns.items())
    )
    output_names = dict.fromkeys([*df.columns, *columns])
    return df.select("*", F.inline(F.array(values))).selectExpr(
        *(
            f"`_new_{name}` AS `{name}`" if name in columns else f"`{name}`"
            for name in output_names
        )
    )
