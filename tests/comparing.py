"""Order-insensitive row comparisons, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pedalcover.plans import sql
from pedalcover.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB. Tables load via Arrow because DuckDB trusts Parquet min/max stats, which omit NaN."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.from_arrow(pq.read_table(path)).to_table(table)
    return connection.sql(sql.build_statement(query_name))


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_sql(query_name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding differences do not misalign the comparison."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 1.234e-9:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-8)
    return value == other
