"""Reports on the distribution of station risk and its sensitivity to model parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcover.config import METRICS, ScoringRules
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import round_for_comparison
from pedalcover.operators import station_risk as risk
from pedalcover.operators.distributions import histogram
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.quantiles import exact_quantiles, quartiles
from pedalcover.operators.ranking import top_k, with_running_totals
from pedalcover.operators.staging import materialize, measure

SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)

_SCORE_COLUMNS = (
    "accident_count",
    "bike_accident_count",
    "cyclist_injuries",
    "local_risk_score",
)


def score_summary(station_risk: DataFrame) -> DataFrame:
    """Summarise the local and blended scores, including the count and share of stations above p75."""
    # Add a null placeholder so both summary rows appear even when there are no stations.
    placeholder = station_risk.sparkSession.sql("SELECT NULL, NULL")
    scores = materialize(
        station_risk.select("local_risk_score", "risk_score")
        .union(placeholder)
        .selectExpr(
            "stack(2, 'local', local_risk_score, 'blended', risk_score) AS (score, value)"
        )
    )
    quantiles = quartiles("value")
    with_quantiles = lookup_join(
        scores,
        exact_quantiles(scores, ["score"], quantiles),
        ["score"],
        list(quantiles),
    )
    return (
        with_quantiles.groupBy("score")
        .agg(
            *aliased_exprs(
                station_count="count(value)",
                mean_score="avg(value)",
                std_score="stddev_samp(value)",
                min_score="min(value)",
                **{name: f"max({name})" for name in quantiles},
                max_score="max(value)",
            ),
            F.count_if(
                round_for_comparison("value") > round_for_comparison("p75")
            ).alias("high_risk_count"),
        )
        .selectExpr(
            "*", "try_divide(high_risk_count, station_count) AS high_risk_share"
        )
    )


def destination_lift(station_risk: DataFrame, notable: float = 0.05) -> DataFrame:
    """Summarise lift (blended minus local score) and count stations that rise or fall by more than `notable`."""
    lift = F.expr("risk_score - local_risk_score")
    return station_risk.agg(
        F.avg(lift).alias("mean_lift"),
        F.max(lift).alias("max_lift"),
        F.min(lift).alias("min_lift"),
        F.count_if(round_for_comparison(lift) > notable).alias("stations_lifted"),
        F.count_if(round_for_comparison(lift) < -notable).alias("stations_reduced"),
    )


def risk_map(tiered_stations: DataFrame) -> DataFrame:
    """Return the map marker and tooltip fields for each tiered station."""
    colours = F.create_map(
        *(F.lit(text) for entry in risk.TIER_COLOURS.items() for text in entry)
    )
    return tiered_stations.select(
        "station_id",
        "name",
        "latitude",
        "longitude",
        "risk_score",
        "local_risk_score",
        "destination_risk_score",
        "accident_count",
        "bike_accident_rate",
        "low_threshold",
        "high_threshold",
        "tier",
        colours[F.col("tier")].alias("colour"),
        F.expr("6 + 10 * risk_score AS marker_radius"),
    )


def top_risk_stations(station_risk: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k stations by blended score with their crash metrics, breaking ties by station ID."""
    station_metrics = station_risk.select(
        "station_id",
        "name",
        "bike_accident_count",
        "cyclist_injuries",
        "bike_severity",
        "accident_count",
        "risk_score",
    )
    return top_k(
        station_metrics,
        [round_for_comparison("risk_score").desc(), F.asc("station_id")],
        k,
    )


def score_histogram(station_risk: DataFrame, bins: int = 30) -> DataFrame:
    """Build an equal-width histogram of the blended scores."""
    return histogram(station_risk, "risk_score", bins).withColumnRenamed(
        "count", "station_count"
    )


def risk_concentration(exposure: DataFrame) -> DataFrame:
    """Compute cumulative shares of stations, crashes and casualties, ranked by descending crash count."""
    sum_exprs = {
        "rank_no": "1",
        "crashes": "accident_count",
        "casualties": "cyclist_injuries",
    }
    counts = exposure.select("station_id", "accident_count", "cyclist_injuries")
    with_totals = with_group_aggregates(
        counts, **{f"all_{name}": f"sum({expr})" for name, expr in sum_exprs.items()}
    )
    sort_order = [F.desc("accident_count"), F.asc("station_id")]
    return with_running_totals(with_totals, sort_order, **sum_exprs).selectExpr(
        "station_id",
        "int(rank_no) AS rank_no",
        "accident_count",
        "rank_no / all_rank_no AS station_share",
        "try_divide(crashes, all_crashes) AS exposure_share",
        "try_divide(casualties, all_casualties) AS casualty_share",
    )


def radius_sensitivity(
    stations: DataFrame,
    crashes: DataFrame,
    radii_m: Sequence[int] = (100, 250, 500),
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Compute local scores for each radius and distance metric.

    Joins once per metric at the largest radius, aggregates by distance band, then sums the bands within each radius.
    """
    stations = materialize(stations)
    group_cols = ("metric", "radius_m")
    radii = F.explode(F.lit(list(radii_m)))
    distance_band = F.coalesce(
        *(F.when(F.col("distance_m") < radius, radius) for radius in sorted(radii_m))
    )
    sites = risk.aggregate_crashes_by_site(crashes)

    def join_with_distance_bands(metric: str) -> DataFrame:
        pairs = risk.join_nearby_stations(
            sites, stations, replace(rules, radius_m=max(radii_m), metric=metric)
        )
        return pairs.withColumns({"metric": F.lit(metric), "ring": distance_band})

    totals = (
        reduce(DataFrame.union, map(join_with_distance_bands, METRICS))
        .groupBy("station_id", "metric", "ring")
        .agg(*aliased_exprs(**risk.EXPOSURE_SUMS))
        .withColumn("radius_m", radii)
        .filter("ring <= radius_m")
        .groupBy("station_id", *group_cols)
        .agg(*aliased_exprs(**risk.EXPOSURE_SUMS))
    )
    station_metric_grid = stations.select(
        "station_id", F.explode(F.lit(list(METRICS))).alias("metric")
    )
    exposure = risk.with_exposure(
        station_metric_grid.withColumn("radius_m", radii), totals, group_cols
    )
    return risk.with_local_score(exposure, rules, group_cols).select(
        "station_id", *group_cols, *_SCORE_COLUMNS
    )


def compute_yearly_risk(
    stations: DataFrame, crash_history: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Compute local scores for each year with crashes, alongside the previous year's scores."""
    stations = materialize(stations)
    crash_history, stats = measure(crash_history, years="collect_set(year(crash_dt))")
    group_cols = ["crash_year"]
    crashes = crash_history.withColumn("crash_year", F.year("crash_dt"))
    years = F.explode(F.lit(stats["years"]).cast("array<int>")).alias("crash_year")
    exposure = risk.with_exposure(
        stations.select("station_id", years),
        risk.aggregate_crashes_by_station(crashes, stations, rules, by=group_cols),
        group_cols,
    )
    previous_year_window = (
        Window.partitionBy("station_id").orderBy("crash_year").rangeBetween(-1, -1)
    )
    return risk.with_local_score(exposure, rules, group_cols).select(
        "station_id",
        "crash_year",
        *_SCORE_COLUMNS,
        F.max("local_risk_score").over(previous_year_window).alias("previous_score"),
    )


def compute_hourly_profiles(
    stations: DataFrame,
    bike_crashes: DataFrame,
    temporal: DataFrame,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Compare each station's hourly crash profile with the citywide profile used for pricing."""
    counts = risk.count_crashes_by_station_hour(
        stations, bike_crashes, rules, crash_count="true"
    )
    city_profile = temporal.groupBy("hour_of_day").agg(
        *aliased_exprs(city_multiplier="avg(temporal_multiplier)")
    )
    station_window = "OVER (PARTITION BY station_id)"
    return lookup_join(
        counts, city_profile, ["hour_of_day"], ["city_multiplier"]
    ).selectExpr(
        "station_id",
        "hour_of_day",
        "crash_count",
        f"try_divide(crash_count, avg(crash_count) {station_window}) AS station_multiplier",
        "city_multiplier",
        f"crash_count > 0 AND crash_count = max(crash_count) {station_window} AS is_peak",
    )


def compute_seasonality(
    stations: DataFrame, bike_history: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Compare summer and winter bicycle crash counts near each station across all years."""
    stations = materialize(stations)
    season_filters = {
        "summer_crashes": f"month(crash_dt) IN {SUMMER_MONTHS}",
        "winter_crashes": f"month(crash_dt) IN {WINTER_MONTHS}",
        "all_crashes": "true",
    }
    crashes = bike_history.withColumn("crash_year", F.year("crash_dt"))
    yearly_counts = risk.aggregate_crashes_by_station(
        crashes, stations, rules, season_filters, ["crash_year"]
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in season_filters}
    return (
        stations.join(yearly_counts, "station_id", "left")
        .groupBy("station_id")
        .agg(*aliased_exprs(**sum_exprs, years_with_crashes="count(crash_year)"))
        .withColumn(
            "summer_winter_ratio", F.try_divide("summer_crashes", "winter_crashes")
        )
    )


def compare_station_risk(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each station's crash count, score and quartile tier between two station risk tables."""
    compare_cols = ("accident_count", "risk_score", "tier")
    old_risk, new_risk = (
        risk.with_quartile_tiers(df).selectExpr(
            "station_id", *(f"{column} AS {column}_{suffix}" for column in compare_cols)
        )
        for suffix, df in (("before", before), ("after", after))
    )
    return old_risk.join(new_risk, "station_id").select(
        "station_id",
        *(
            f"{column}_{suffix}"
            for column in compare_cols
            for suffix in ("before", "after")
        ),
    )
