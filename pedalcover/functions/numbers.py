"""Null-safe and NaN-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded to this many decimals before ranking, tiering and binning, so that
# floating-point summation order cannot move a station across a threshold.
COMPARISON_DECIMALS = 9


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null if the value is None."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def all_present(*columns: str) -> Column:
    """True if no column is null or NaN."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in columns)
    )


def all_finite(*columns: str) -> Column:
    """True if no column is null, NaN or infinite. Spark orders NaN above infinity."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in columns
        )
    )


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale so that low maps to 0 and high to 1. Values map to 0 if high <= low; nulls are preserved."""
    return F.when(high > low, (value - low) / (high - low)).when(value.isNotNull(), 0.0)


def round_for_comparison(score: Column | str) -> Column:
    """Round a score for stable comparison with other scores and thresholds."""
    return F.round(score, COMPARISON_DECIMALS)
