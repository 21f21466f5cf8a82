"""Station risk scoring: nearby crash exposure blended with the risk of trip destinations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import ScoringRules
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import (
    round_for_comparison,
    double,
    min_max_scale,
    ratio_or_zero,
)
from pedalcover.operators.crashes import with_scoring_flags
from pedalcover.operators.joins import (
    skew_aware_join,
    lookup_join,
    with_group_aggregates,
)
from pedalcover.operators.proximity import radius_join
from pedalcover.operators.quantiles import exact_quantiles, quartiles
from pedalcover.operators.staging import materialize, get_table_size, stage_table

# Per-crash SQL expressions that are summed into the exposure counts of nearby stations.
EXPOSURE_TERMS = {
    "accident_count": "collision_id IS NOT NULL",
    "bike_accident_count": "is_bike_narrow",
    "cyclist_injuries": "cyclist_casualties",
    "total_injuries": "persons_injured",
}
EXPOSURE_COLUMNS = tuple(EXPOSURE_TERMS)
EXPOSURE_SUMS = {name: f"sum({name})" for name in EXPOSURE_COLUMNS}
SEVERITY_COLUMNS = ("bike_severity", "severity_score", "bike_accident_rate")
STATION_RISK_COLUMNS = (
    "station_id",
    "name",
    "latitude",
    "longitude",
    *EXPOSURE_COLUMNS,
    *SEVERITY_COLUMNS,
    "local_risk_score",
    "destination_risk_score",
    "risk_score",
)

# Risk tiers from low to high with their map colours, and the fixed thresholds between them.
TIER_COLOURS = {"Low": "#2ecc71", "Medium": "#f39c12", "High": "#e74c3c"}
FIXED_THRESHOLDS = (0.33, 0.66)

_HOPS_PER_CHECKPOINT = 5


def join_nearby_stations(
    points: DataFrame, stations: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Join each point to every station strictly within the radius, adding distance_m."""
    pairs = radius_join(points, stations, ["station_id"], rules.radius_m, rules.metric)
    return pairs.filter(F.col("distance_m") < rules.radius_m)


def join_crashes_to_stations(
    crashes: DataFrame, stations: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add scoring flags to each crash and join it to every station within the scoring radius."""
    return join_nearby_stations(with_scoring_flags(crashes), stations, rules)


def aggregate_crashes_by_site(
    crashes: DataFrame,
    metric_exprs: Mapping[str, str] = EXPOSURE_TERMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum SQL expressions over crashes, grouped by exact coordinates and the `by` columns.

    Crash reports are geocoded to intersections, so pre-aggregating lets the spatial join match
    each intersection to its nearby stations once, regardless of its crash count.
    """
    sum_exprs = {name: f"sum(bigint({expr}))" for name, expr in metric_exprs.items()}
    return (
        with_scoring_flags(crashes)
        .groupBy("latitude", "longitude", *by)
        .agg(*aliased_exprs(**sum_exprs))
    )


def aggregate_crashes_by_station(
    crashes: DataFrame,
    stations: DataFrame,
    rules: ScoringRules = ScoringRules(),
    metric_exprs: Mapping[str, str] = EXPOSURE_TERMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum SQL expressions over nearby crashes per station and `by` group, omitting stations with none."""
    pairs = join_nearby_stations(
        aggregate_crashes_by_site(crashes, metric_exprs, by), stations, rules
    )
    return pairs.groupBy("station_id", *by).agg(
        *aliased_exprs(**{name: f"sum({name})" for name in metric_exprs})
    )


def with_exposure(
    stations: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join stations to the output of aggregate_crashes_by_station, filling missing counts with 0."""
    return stations.join(totals, ["station_id", *by], "left").fillna(
        0, EXPOSURE_COLUMNS
    )


def count_crashes_by_station_hour(
    stations: DataFrame,
    crashes: DataFrame,
    rules: ScoringRules = ScoringRules(),
    **predicates: str,
) -> DataFrame:
    """Count the nearby crashes matching each SQL predicate, for every station and hour_of_day."""
    stations = materialize(stations)
    crashes_with_hour = crashes.withColumn("hour_of_day", F.hour("crash_dt"))
    hourly_counts = aggregate_crashes_by_station(
        crashes_with_hour, stations, rules, predicates, ["hour_of_day"]
    )
    station_hours = stations.selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
    return station_hours.join(
        hourly_counts, ["station_id", "hour_of_day"], "left"
    ).fillna(0, list(predicates))


def with_severity(exposure: DataFrame) -> DataFrame:
    """Add the three severity ratios. They are descriptive only and do not affect the score."""
    return exposure.withColumns(
        {
            "bike_severity": ratio_or_zero("cyclist_injuries", "bike_accident_count"),
            "severity_score": ratio_or_zero("total_injuries", "accident_count"),
            "bike_accident_rate": ratio_or_zero(
                "bike_accident_count", "accident_count"
            ),
        }
    )


def with_local_score(
    exposure: DataFrame, rules: ScoringRules = ScoringRules(), by: Sequence[str] = ()
) -> DataFrame:
    """Add local_risk_score, scaled over all stations or within each `by` group.

    Each count is min-max scaled before weighting. Otherwise the much larger total crash count
    would dominate the two cyclist-related counts.
    """
    weights = {
        "bike_accident_count": rules.bike_crash_weight,
        "cyclist_injuries": rules.casualty_weight,
        "accident_count": rules.all_crash_weight,
    }
    bounds = {
        f"_{agg}_{column}": f"{agg}({column})"
        for column in weights
        for agg in ("min", "max")
    }
    score = sum(
        weight
        * min_max_scale(F.col(column), F.col(f"_min_{column}"), F.col(f"_max_{column}"))
        for column, weight in weights.items()
    )
    with_bounds = with_group_aggregates(exposure, by, **bounds)
    return with_bounds.withColumn(
        "local_risk_score", F.greatest(score, double(rules.floor))
    ).drop(*bounds)


def local_risk(
    stations: DataFrame, crashes: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return every station with its exposure counts, severity ratios and local score."""
    stations = materialize(stations)
    exposure = with_exposure(
        stations, aggregate_crashes_by_station(crashes, stations, rules)
    )
    return with_severity(with_local_score(exposure, rules))


def with_end_risk(routes: DataFrame, scored_stations: DataFrame) -> DataFrame:
    """Add the end station's local score as end_risk, dropping routes that end at an unknown station."""
    return lookup_join(
        routes,
        scored_stations,
        {"end_station_id": "station_id"},
        {"end_risk": "local_risk_score"},
    )


def with_destination_risk(
    scored_stations: DataFrame, routes: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add the trip-weighted mean local score of each station's destinations and the blended risk_score.

    Blending avoids underpricing low-risk stations whose trips end in high-risk areas. Stations
    with no outgoing trips fall back to their own local score.
    """
    scored_stations = materialize(scored_stations)
    # Clamp the mean and blend using a difference so that equal scores stay exactly equal. Otherwise
    # trip risk scaling would amplify a floating-point error across the full tariff range.
    mean_expr = "sum(trip_count * end_risk) / sum(trip_count)"
    destination_means = (
        with_end_risk(routes, scored_stations)
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            *aliased_exprs(
                mean_end_risk=f"least(greatest({mean_expr}, min(end_risk)), max(end_risk))"
            )
        )
    )
    local_score = F.col("local_risk_score")
    destination_score = F.coalesce("mean_end_risk", local_score)
    blended_score = local_score + (1 - rules.local_weight) * (
        destination_score - local_score
    )
    return (
        scored_stations.join(destination_means, "station_id", "left")
        .withColumns(
            {"destination_risk_score": destination_score, "risk_score": blended_score}
        )
        .drop("mean_end_risk")
    )


def score_stations(
    stations: DataFrame,
    crashes: DataFrame,
    routes: DataFrame,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Build the station risk table from stations, cleaned crashes and the output of route_counts."""
    station_risk = with_destination_risk(
        local_risk(stations, crashes, rules), routes, rules
    )
    return station_risk.select(*STATION_RISK_COLUMNS)


def station_flows(routes: DataFrame, scored_stations: DataFrame) -> DataFrame:
    """Return routes between known stations with their departure share and destination risk contribution."""
    scored_stations = materialize(scored_stations)
    matched_routes = lookup_join(
        with_end_risk(routes, scored_stations),
        scored_stations,
        {"start_station_id": "station_id"},
        how="semi",
    )
    return with_group_aggregates(
        matched_routes, ["start_station_id"], departures="sum(trip_count)"
    ).selectExpr(
        "start_station_id",
        "end_station_id",
        "trip_count",
        "trip_count / departures AS share",
        "end_risk",
        "trip_count / departures * end_risk AS contribution",
    )


def network_risk(
    scored_stations: DataFrame,
    flows: DataFrame,
    rules: ScoringRules = ScoringRules(),
    tolerance: float = 1e-10,
) -> DataFrame:
    """Propagate destination risk by fixed-point iteration and return station_id and network_risk_score.

    Each hop shrinks the error by a factor of the destination weight, so the number of hops can be
    derived from the tolerance up front, avoiding extra passes to check convergence.
    """
    destination_weight = 1 - rules.local_weight
    if destination_weight >= 1:
        raise ValueError("scores only settle if local_weight is above 0")
    num_hops = (
        math.ceil(math.log(tolerance) / math.log(destination_weight))
        if destination_weight
        else 0
    )

    scores = materialize(
        scored_stations.selectExpr("station_id", "local_risk_score AS score")
    )
    score_bytes = get_table_size(scores).bytes
    # Add a self-loop to each station with no outgoing flows so that its score stays unchanged.
    sink_nodes = lookup_join(
        scores,
        flows.select("start_station_id").distinct(),
        {"station_id": "start_station_id"},
        how="anti",
    )
    edges = flows.selectExpr(
        "start_station_id AS origin", "end_station_id AS station_id", "share"
    )
    edges = edges.union(sink_nodes.selectExpr("station_id", "station_id", "1D"))
    edges = stage_table(
        lookup_join(edges, scores, {"origin": "station_id"}, {"local": "score"})
    )

    blend_expr = f"max(local) + {destination_weight}D * sum(share * (score - local))"
    for hop in range(1, num_hops + 1):
        scored_edges = skew_aware_join(edges, scores, ["station_id"], score_bytes)
        scores = scored_edges.groupBy(F.col("origin").alias("station_id")).agg(
            *aliased_exprs(score=blend_expr)
        )
        if hop % _HOPS_PER_CHECKPOINT == 0:
            scores = stage_table(scores)
    return scores.withColumnRenamed("score", "network_risk_score")


def quartile_thresholds(
    station_risk: DataFrame, score_col: str = "risk_score"
) -> tuple[float | None, float | None]:
    """Return the exact 25th and 75th percentiles of a score column."""
    percentiles = exact_quantiles(station_risk, [], quartiles(score_col)).first()
    return percentiles["p25"], percentiles["p75"]


def with_tiers(
    station_risk: DataFrame,
    thresholds: tuple[float | None, float | None] = FIXED_THRESHOLDS,
) -> DataFrame:
    """Add both thresholds and the risk tier. A score equal to a threshold gets the higher tier."""
    low, high = map(double, thresholds)
    low_tier, medium_tier, high_tier = TIER_COLOURS
    score = round_for_comparison("risk_score")
    tier = F.when(score < round_for_comparison(low), low_tier).when(
        score < round_for_comparison(high), medium_tier
    )
    return station_risk.withColumns(
        {
            "low_threshold": low,
            "high_threshold": high,
            "tier": tier.otherwise(high_tier),
        }
    )


def with_quartile_tiers(station_risk: DataFrame) -> DataFrame:
    """Add risk tiers using the 25th and 75th percentiles of risk_score as thresholds."""
    station_risk = materialize(station_risk)
    return with_tiers(station_risk, quartile_thresholds(station_risk))
