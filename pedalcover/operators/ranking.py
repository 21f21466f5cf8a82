"""Global ranks and running totals that avoid sorting the whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import materialize


def top_k(rows: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top k rows with a 1-based rank_no. Each task emits only its local top k."""
    top_rows = rows.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Column], **exprs: str
) -> DataFrame:
    """Add a running total, including the current row, for each SQL expression. The ordering must have no ties.

    Rows are range-partitioned. Each partition computes its own running total, offset by the totals of the
    preceding partitions. Only those totals, one row per partition, are processed in a single task.
    """
    partitioned = materialize(
        materialize(rows)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *aliased_exprs(**{name: f"sum({expr})" for name, expr in exprs.items()})
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in exprs
        }
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(F.expr(expr)).over(running_window)
        for name, expr in exprs.items()
    }
    return (
        lookup_join(partitioned, offsets, ["_range"], list(exprs))
        .withColumns(running_totals)
        .drop("_range")
    )
