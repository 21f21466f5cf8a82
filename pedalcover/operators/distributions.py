"""Histograms, kernel density estimates and ROC curves, computed from value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import (
    COMPARISON_DECIMALS,
    round_for_comparison,
    double,
)
from pedalcover.operators.grids import fill_grid, number_range
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.staging import materialize, measure

# Values are binned at 1/32 of a bandwidth and replaced by the bin mean, and kernels are truncated at six
# bandwidths. The combined approximation error is at most about 0.01% of the peak density.
_BINS_PER_BANDWIDTH = 32
_KERNEL_CUTOFF = 6


def histogram(
    df: DataFrame,
    value_col: str,
    bins: int = 30,
    weight: str = "1L",
    padding: float = 0.5,
) -> DataFrame:
    """Compute an equal-width histogram over the value range, returning bin_no, bin_low, bin_high and count.

    Bins include their lower edge, and the last bin also includes its upper edge. If all values are
    equal, the range is extended by `padding` on both sides.
    """
    df, bounds = measure(df, low=f"min({value_col})", high=f"max({value_col})")
    low, high = bounds["low"], bounds["high"]
    if low is not None and round(low, COMPARISON_DECIMALS) == round(
        high, COMPARISON_DECIMALS
    ):
        low, high = low - padding, high + padding
    start = double(low)
    span = double(high) - double(low)

    position = round_for_comparison(bins * (F.col(value_col) - start) / span)
    bin_no = F.least(F.floor(position) + 1, F.lit(bins)).cast("int")
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(bin_no.alias("bin_no"))
        .agg(*aliased_exprs(count=f"sum({weight})"))
    )
    return fill_grid(number_range(df.sparkSession, "bin_no", 1, bins), counts).select(
        "bin_no",
        (start + (F.col("bin_no") - 1) * span / bins).alias("bin_low"),
        (start + F.col("bin_no") * span / bins).alias("bin_high"),
        "count",
    )


def moments(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Compute weighted statistics per group: n, mean, std (sample standard deviation), low and high.

    Uses a two-pass algorithm to avoid the catastrophic cancellation of the sum-of-squares formula.
    """
    with_mean = with_group_aggregates(
        counts,
        group_cols,
        _mean=f"try_divide(sum({value_col} * {weight}), sum({weight}))",
    )
    return with_mean.groupBy(*group_cols).agg(
        *aliased_exprs(
            n=f"sum({weight})",
            mean="max(_mean)",
            std=f"sqrt(try_divide(sum({weight} * pow({value_col} - _mean, 2)), sum({weight}) - 1))",
            low=f"min({value_col})",
            high=f"max({value_col})",
        )
    )


def kernel_density(
    df: DataFrame, group_cols: Sequence[str], value_col: str, num_points: int = 1000
) -> DataFrame:
    """Estimate a Gaussian kernel density per group with Scott's bandwidth, returning point_no, x and density.

    The grid extends half the value range beyond each end. Groups with fewer than two distinct values
    are omitted. Values are binned and each bin contributes only to grid points within the kernel cutoff,
    so after the initial count the cost is nearly independent of the number of rows.
    """
    counts = materialize(
        df.groupBy(*group_cols, F.col(value_col).alias("value"))
        .count()
        .filter("value IS NOT NULL")
    )
    kde_params = materialize(
        moments(counts, group_cols, "value", "count")
        .filter("high > low")
        .selectExpr(
            *group_cols,
            "n",
            "std * pow(n, -0.2D) AS bandwidth",
            "low - (high - low) / 2 AS origin",
            f"2 * (high - low) / {num_points - 1} AS step",
        )
    )
    param_cols = ["bandwidth", "origin", "step"]
    binned = (
        lookup_join(counts, kde_params, group_cols, param_cols, null_safe=True)
        .groupBy(
            *group_cols,
            *param_cols,
            F.expr(f"floor((value - origin) * {_BINS_PER_BANDWIDTH} / bandwidth)"),
        )
        .agg(
            *aliased_exprs(mass="sum(count)", centre="sum(value * count) / sum(count)")
        )
    )
    first_point_sql = (
        f"greatest(floor((centre - {_KERNEL_CUTOFF} * bandwidth - origin) / step), 0)"
    )
    last_point_sql = f"least(ceil((centre + {_KERNEL_CUTOFF} * bandwidth - origin) / step), {num_points - 1})"
    kernel_sql = "exp(-pow((origin + point_no * step - centre) / bandwidth, 2) / 2)"
    kernel_sums = (
        binned.selectExpr(
            "*",
            f"explode(sequence(int({first_point_sql}), int({last_point_sql}))) AS point_no",
        )
        .groupBy(*group_cols, "point_no")
        .agg(*aliased_exprs(height=f"sum(mass * {kernel_sql})"))
    )
    grid = kde_params.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
    )
    filled_grid = lookup_join(
        grid, kernel_sums, [*group_cols, "point_no"], ["height"], "left", null_safe=True
    )
    return filled_grid.selectExpr(
        *group_cols,
        "point_no",
        "origin + point_no * step AS x",
        "coalesce(height, 0D) / (n * bandwidth * sqrt(2 * pi())) AS density",
    )


def roc_curve(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return per score: row_count, positives, the true and false positive rates at that threshold, and the overall auc.

    The per-score counts are processed in a single task, so the score must have bounded cardinality,
    such as a price in cents or a rounded probability. Ties get half weight in the AUC.
    """
    counts = df.groupBy(score_col).agg(
        *aliased_exprs(
            row_count="count(*)",
            positives=f"sum({label_col})",
            negatives=f"sum(1 - {label_col})",
        )
    )
    cumulative_window = f"OVER (ORDER BY {score_col} DESC)"
    rates = counts.selectExpr(
        "*",
        f"try_divide(sum(positives) {cumulative_window}, sum(positives) OVER ()) AS true_positive_rate",
        f"try_divide(sum(negatives) {cumulative_window}, sum(negatives) OVER ()) AS false_positive_rate",
        "try_divide(negatives, sum(negatives) OVER ()) AS tied",
    )
    concordance_sql = "positives * (1 - false_positive_rate + tied / 2)"
    auc_sql = f"try_divide(sum({concordance_sql}) OVER (), sum(positives) OVER ())"
    return rates.withColumn("auc", F.expr(auc_sql)).drop("negatives", "tied")
