"""Exact quantiles for groups of any size.

Callers pre-aggregate to value counts, which reduces most groups to a few thousand rows. Spark's
percentile then buffers each group in memory. Groups that are still too large are first compacted,
using distributed selection, to the few values that can affect the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import materialize, get_table_size, stage_table

GROUP_LIMIT_SETTING = "spark.pedalcover.quantileGroupRows"

# Up to roughly this many values, a single task is faster than the extra jobs needed for compaction.
DEFAULT_GROUP_LIMIT = 500_000

_SLICES_PER_QUANTILE = 32


class Quantile(NamedTuple):
    """The value of a column at zero-based rank (n - 1) * level, interpolated linearly."""

    column: str
    level: float


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def quartiles(column: str) -> dict[str, Quantile]:
    return {
        "p25": Quantile(column, 0.25),
        "p50": median(column),
        "p75": Quantile(column, 0.75),
    }


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str = "1L",
    **aggregates: str,
) -> DataFrame:
    """Return one row per group with the named quantiles and any additional SQL aggregates.

    `weight` is a SQL expression for each row's frequency. Null values are ignored and null keys form a group.
    """
    rows = materialize(rows)
    levels = _distinct_levels(quantiles)
    large_groups = _find_large_groups(rows, by, levels)
    if large_groups is None:
        return _aggregate_small_groups(rows, by, quantiles, weight, aggregates)
    if not by:
        single_group = rows.withColumn("_all", F.lit(0))
        return _aggregate_large_groups(
            single_group, ["_all"], quantiles, weight, aggregates
        ).drop("_all")
    small, large = (
        lookup_join(rows, large_groups, by, how=how, null_safe=True)
        for how in ("anti", "semi")
    )
    return _aggregate_small_groups(
        small, by, quantiles, weight, aggregates
    ).unionByName(_aggregate_large_groups(large, by, quantiles, weight, aggregates))


def values_at_ranks(counts: DataFrame, value: str, **ranks: str) -> DataFrame:
    """Return one row with the values at the given zero-based ranks, each a SQL expression in the row count n.

    `counts` has a `count` for each distinct value. It is processed in a single task, so use this only
    for low-cardinality values, such as prices in cents.
    """
    cumulative_counts = counts.selectExpr(
        value,
        f"sum(count) OVER (ORDER BY {value}) AS through",
        "sum(count) OVER () AS n",
    )
    value_exprs = {
        name: f"min(IF(through > {rank}, {value}, NULL))"
        for name, rank in ranks.items()
    }
    return cumulative_counts.agg(*aliased_exprs(**value_exprs))


def with_overall_group(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Duplicate every row into a grand total group, with null grouping keys and is_total set to true."""
    duplicated = rows.selectExpr("*", "explode(array(false, true)) AS is_total")
    return duplicated.withColumns(
        {key: F.expr(f"IF(is_total, NULL, {key})") for key in by}
    )


def _aggregate_small_groups(
    rows: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Aggregate groups that are known to be within the row limit.

    The rows are already distinct, so partial aggregation would not reduce them and its buffers would cost
    more to shuffle than the rows. Requesting all levels at once lets a column's quantiles share one buffer.
    """
    levels = _distinct_levels(quantiles)
    levels_sql = f"array({', '.join(f'{level}D' for level in levels)})"
    quantile_exprs = {
        name: f"percentile({q.column}, {levels_sql}, {weight})[{levels.index(q.level)}]"
        for name, q in quantiles.items()
    }
    partitioned = rows.repartition(*by) if by else rows
    return partitioned.groupBy(*by).agg(*aliased_exprs(**quantile_exprs, **aggregates))


def _aggregate_large_groups(
    rows: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Aggregate large groups, compacting all quantile columns together until each group is within the row limit."""
    columns = dict.fromkeys(quantile.column for quantile in quantiles.values())
    stack_args = ", ".join(f"'{column}', double({column})" for column in columns)
    keys = [*by, "_column"]
    levels = _distinct_levels(quantiles)
    counts = materialize(
        rows.selectExpr(
            "*", f"stack({len(columns)}, {stack_args}) AS (_column, _value)"
        )
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(*aliased_exprs(_weight=f"sum({weight})"))
    )
    while _find_large_groups(counts, keys, levels) is not None:
        counts = stage_table(_compact_groups(counts, keys, levels))

    stacked_quantiles = {
        name: Quantile(f"IF(_column = '{q.column}', _value, NULL)", q.level)
        for name, q in quantiles.items()
    }
    results = _aggregate_small_groups(counts, by, stacked_quantiles, "_weight", {})
    groups = materialize(
        rows.groupBy(*by).agg(*aliased_exprs(_length="count(*)", **aggregates))
    )
    return lookup_join(
        groups, results, by, list(quantiles), "left", null_safe=True
    ).select(*by, *quantiles, *aggregates)


def _distinct_levels(quantiles: Mapping[str, Quantile]) -> list[float]:
    return sorted({quantile.level for quantile in quantiles.values()})


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame | None:
    """Return the groups over the row limit, or None. Compaction requires a limit above its bucket count."""
    configured_limit = rows.sparkSession.conf.get(
        GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)
    )
    limit = max(int(configured_limit), 2 * _SLICES_PER_QUANTILE * len(levels))
    if get_table_size(rows).rows <= limit:
        return None
    large_groups = materialize(
        rows.groupBy(*keys)
        .agg(*aliased_exprs(_length="count(*)"))
        .filter(f"_length > {limit}")
    )
    return large_groups if get_table_size(large_groups).rows else None


def _compact_groups(
    counts: DataFrame, keys: list[str], levels: Sequence[float]
) -> DataFrame:
    """Reduce each group's row count without changing the requested quantiles.

    Approximate percentiles split a group into buckets of adjacent values. A bucket with no target rank
    collapses to one row with the same total weight, so all other values keep their ranks. The
    approximation error affects only how many rows a pass removes.
    """
    num_buckets = _SLICES_PER_QUANTILE * len(levels)
    pivot_levels = [i / num_buckets for i in range(1, num_buckets)]
    pivots = counts.groupBy(*keys).agg(
        F.percentile_approx("_value", pivot_levels, 10 * num_buckets).alias("_pivots")
    )
    bucketed = lookup_join(
        counts, pivots, keys, ["_pivots"], null_safe=True
    ).withColumn("_slice", F.expr("size(filter(_pivots, pivot -> pivot < _value))"))

    group_window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("_weight").over(group_window.orderBy("_slice"))
    last_rank = F.sum("_weight").over(group_window) - 1
    has_target_rank = F.lit(False)
    for level in levels:
        rank = last_rank * level
        has_target_rank |= (cumulative_weight > F.floor(rank)) & (
            cumulative_weight - F.col("_weight") <= F.ceil(rank)
        )
    buckets = materialize(
        bucketed.groupBy(*keys, "_slice")
        .agg(*aliased_exprs(_value="min(_value)", _weight="sum(_weight)"))
        .withColumn("_wanted", has_target_rank)
    )

    candidates = lookup_join(
        bucketed,
        buckets.filter("_wanted"),
        [*keys, "_slice"],
        how="semi",
        null_safe=True,
    )
    return candidates.select(counts.columns).union(
        buckets.filter("NOT _wanted").select(counts.columns)
    )
