"""Reports on ride premiums and rating factors. `priced` is always the result of PricingModel.price."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import RIDER_TYPES
from pedalcover.functions import times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.distributions import (
    histogram,
    kernel_density,
    moments,
    roc_curve,
)
from pedalcover.operators.grids import (
    WEEK_CELL,
    fill_grid,
    week_cells,
    pivot_by_weekday,
)
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.pricing import PricingModel
from pedalcover.operators.quantiles import (
    exact_quantiles,
    quartiles,
    values_at_ranks,
    with_overall_group,
)
from pedalcover.operators.staging import materialize

FACTOR_AVG_EXPRS = {
    "avg_station_risk": "avg(start_station_risk_score)",
    "avg_temporal": "avg(temporal_multiplier)",
    "avg_rider": "avg(rider_multiplier)",
    "avg_premium": "avg(premium_cents) / 100",
}


def factor_decomposition(priced: DataFrame) -> DataFrame:
    """Average the rating factors and premium by hour and weekday. Unparseable start times form a separate group."""
    return priced.groupBy(*WEEK_CELL).agg(
        *aliased_exprs(**FACTOR_AVG_EXPRS, trip_count="count(*)")
    )


def factor_matrices(decomposition: DataFrame) -> DataFrame:
    """Pivot each factor_decomposition average into an hour-by-weekday matrix, labelled by `measure`."""
    decomposition = materialize(decomposition)
    matrices = (
        pivot_by_weekday(decomposition, avg_col).select(
            F.lit(avg_col).alias("measure"), "*"
        )
        for avg_col in FACTOR_AVG_EXPRS
    )
    return reduce(DataFrame.union, matrices)


def daypart_comparison(decomposition: DataFrame) -> DataFrame:
    """Compare early hours with the rest of the day, weighting all hour-weekday cells with trips equally."""
    cells = fill_grid(week_cells(decomposition.sparkSession), decomposition)
    return cells.groupBy(times.daypart("hour_of_day").alias("daypart")).agg(
        *aliased_exprs(
            **{avg_col: f"avg({avg_col})" for avg_col in FACTOR_AVG_EXPRS},
            trip_count="sum(trip_count)",
        )
    )


def risk_summary(priced: DataFrame) -> DataFrame:
    """Return the trip risk score's mean, standard deviation and exact quartiles, per rider type and overall."""
    group_cols = ["is_total", "member_casual"]
    counts = priced.groupBy("member_casual", "trip_risk_score").count()
    # Add a zero-weight placeholder so the total row appears even when there are no trips.
    placeholder = priced.sparkSession.sql("SELECT true AS is_total, 0L AS count")
    counts = materialize(
        with_overall_group(counts, ["member_casual"]).unionByName(
            placeholder, allowMissingColumns=True
        )
    )
    stats = moments(counts, group_cols, "trip_risk_score", "count").selectExpr(
        *group_cols, "n AS trip_count", "mean AS mean_score", "std AS std_score"
    )
    quantiles = quartiles("trip_risk_score")
    return lookup_join(
        stats,
        exact_quantiles(counts, group_cols, quantiles, "count"),
        group_cols,
        list(quantiles),
        null_safe=True,
    )


def premium_summary(priced: DataFrame) -> DataFrame:
    """Return a single row of premium statistics. Quartiles are observed values, not interpolated."""
    counts = materialize(priced.groupBy("premium_usd").count())
    non_null_counts = counts.filter("premium_usd IS NOT NULL")
    ranks = {
        name: f"floor((n - 1) * {q.level} + 0.5)"
        for name, q in quartiles("premium_usd").items()
    }
    quartile_values = (
        values_at_ranks(non_null_counts, "premium_usd", **ranks)
        .select(F.struct(*ranks))
        .scalar()
    )
    trip_count_expr = "coalesce(sum(count) FILTER (WHERE premium_usd IS NOT NULL), 0)"
    counts_with_mean = with_group_aggregates(
        counts, mean=f"try_divide(sum(premium_usd * count), {trip_count_expr})"
    )
    summary = counts_with_mean.agg(
        *aliased_exprs(
            trip_count=trip_count_expr,
            null_count="coalesce(sum(count) FILTER (WHERE premium_usd IS NULL), 0)",
            mean_premium="max(mean)",
            std_premium=f"sqrt(try_divide(sum(count * pow(premium_usd - mean, 2)), {trip_count_expr} - 1))",
            min_premium="min(premium_usd)",
            max_premium="max(premium_usd)",
        )
    )
    return summary.withColumn("cuts", quartile_values).select(
        *summary.columns[:-1], "cuts.*", "max_premium"
    )


def premium_histogram(priced: DataFrame, bins: int = 30) -> DataFrame:
    """Build a premium histogram, binning in whole cents so boundary values always fall in the upper bin."""
    counts = priced.groupBy("premium_cents").count()
    return histogram(
        counts, "premium_cents", bins, weight="count", padding=50
    ).selectExpr(
        "bin_no",
        "bin_low / 100 AS bin_low",
        "bin_high / 100 AS bin_high",
        "count AS trip_count",
    )


def density_by_rider(priced: DataFrame, value: str) -> DataFrame:
    """Compute a kernel density estimate of the given column for each rider type in RIDER_TYPES."""
    known_rider_trips = priced.filter(F.col("member_casual").isin(*RIDER_TYPES))
    return kernel_density(known_rider_trips, ["member_casual"], value)


def compute_rider_mix_by_tier(priced: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return trip counts, trip shares and average premium by start station tier and rider type."""
    counts = (
        lookup_join(priced, tiers, {"start_station_id": "station_id"}, ["tier"])
        .groupBy("tier", "member_casual")
        .agg(
            *aliased_exprs(
                trip_count="count(*)", avg_premium=FACTOR_AVG_EXPRS["avg_premium"]
            )
        )
    )
    return with_group_aggregates(
        counts, ["tier"], tier_trips="sum(trip_count)"
    ).selectExpr(
        *counts.columns,
        "trip_count / sum(trip_count) OVER (PARTITION BY member_casual) AS share_of_type",
        "trip_count / tier_trips AS share_of_tier",
    )


def formula_validation(labelled_trips: DataFrame) -> DataFrame:
    """Compute the ROC curve and AUC for the premium as a predictor of a nearby crash."""
    return roc_curve(labelled_trips, "premium_cents", "accident_proximal").selectExpr(
        "premium_cents",
        "row_count AS trip_count",
        "positives AS proximal_count",
        "true_positive_rate",
        "false_positive_rate",
        "auc",
    )


def compare_rate_models(
    trips: DataFrame, old_model: PricingModel | None, new_model: PricingModel
) -> DataFrame:
    """For each station in either model, compare risk scores and the premiums of trips that both can price."""
    rides = new_model.price(trips).select(
        *trips.columns, F.col("premium_cents").alias("new_cents")
    )
    scores = new_model.stations.selectExpr(
        "station_id", "risk_score AS risk_score_after"
    )
    if old_model is None:
        rides = rides.selectExpr("*", "int(NULL) AS old_cents")
        scores = scores.selectExpr("*", "double(NULL) AS risk_score_before")
    else:
        rides = old_model.quote(rides).withColumnRenamed("premium_cents", "old_cents")
        old_scores = old_model.stations.selectExpr(
            "station_id", "risk_score AS risk_score_before"
        )
        scores = scores.join(old_scores, "station_id", "full")
    agg_exprs = {
        "trip_count": "count(*)",
        "compared_trips": "count(old_cents)",
        "old_cents": "sum(old_cents)",
        "new_cents": "sum(new_cents) FILTER (WHERE old_cents IS NOT NULL)",
        "trips_raised": "count_if(new_cents > old_cents)",
        "trips_lowered": "count_if(new_cents < old_cents)",
    }
    premium_changes = rides.groupBy(F.col("start_station_id").alias("station_id")).agg(
        *aliased_exprs(**agg_exprs)
    )
    comparison = scores.join(premium_changes, "station_id", "left").fillna(
        0, list(agg_exprs)
    )
    return comparison.select(
        "station_id", "risk_score_before", "risk_score_after", *agg_exprs
    )
