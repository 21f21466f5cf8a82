"""Transfer learning to price rides in a target city with little crash history, using a source city with more.

The model transfers the relationship between crashes and features available from any trip log: the
traffic at and around a station. A Poisson regression fitted on the source city gives each target
station a prior, which is then updated with the station's observed crashes (gamma-Poisson
credibility). The temporal profile is transferred in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import CASUAL, GROUND, ScoringRules, Tariff
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import double, min_max_scale
from pedalcover.operators import station_risk as risk
from pedalcover.operators.grids import WEEK_CELL, fill_grid
from pedalcover.operators.joins import with_group_aggregates
from pedalcover.operators.multipliers import temporal_multipliers, week_cell_counts
from pedalcover.operators.pricing import PricingModel
from pedalcover.operators.proximity import radius_join
from pedalcover.operators.staging import run_concurrently, materialize, measure
from pedalcover.operators.stations import build_stations
from pedalcover.operators.trips import route_counts

NEIGHBOURHOOD_M = 500.0

# Prior weight of the source city's temporal profile, as an equivalent number of target city crashes.
PRIOR_CRASH_COUNT = 500

# Volumes are normalised by the city mean so that features are comparable across cities of different sizes.
_FEATURES = {
    "volume": "log1p(departures / mean_departures)",
    "surroundings": "log1p(nearby_departures / mean_nearby)",
    "casual_rate": "(casual + 1) / (departures + 6)",
}
_MIN_DISPERSION = 1e-3


@dataclass(frozen=True)
class CityData:
    """A city's trip log and its cleaned bicycle crashes to date."""

    trips: DataFrame
    bike_crashes: DataFrame


def adapt_model(
    source: CityData,
    target: CityData,
    rules: ScoringRules = ScoringRules(),
    tariff: Tariff = Tariff(),
) -> PricingModel:
    """Fit a pricing model for the target city using priors from the source city.

    The model's station table also includes observed_crashes, the transferred prior_crashes and the
    posterior expected_crashes, which is scaled to give the local risk score.
    """
    source_features, target_features = run_concurrently(
        source.trips.sparkSession,
        lambda: _build_station_features(source, rules),
        lambda: _build_station_features(target, rules),
    )
    relative_rate_sql = _fit_crash_rate_sql(source_features)
    dispersion = _with_prior(source_features, relative_rate_sql).selectExpr(
        "try_divide(sum(pow(observed_crashes - prior_crashes, 2) - observed_crashes),"
        " sum(pow(prior_crashes, 2)))"
    )
    prior_shape = 1 / max(dispersion.first()[0] or 0.0, _MIN_DISPERSION)
    posterior_sql = f"prior_crashes * ({prior_shape}D + observed_crashes) / ({prior_shape}D + prior_crashes)"
    adapted = with_group_aggregates(
        _with_prior(target_features, relative_rate_sql).withColumn(
            "expected_crashes", F.expr(posterior_sql)
        ),
        fewest="min(expected_crashes)",
        most="max(expected_crashes)",
    )
    score = min_max_scale(F.col("expected_crashes"), F.col("fewest"), F.col("most"))
    local_scores = adapted.withColumn(
        "local_risk_score", F.greatest(score, double(rules.floor))
    )
    stations = risk.with_destination_risk(
        local_scores, route_counts(target.trips), rules
    ).select(
        *risk.STATION_RISK_COLUMNS,
        "observed_crashes",
        "prior_crashes",
        "expected_crashes",
    )
    return PricingModel.fit(
        target.trips, stations, _blend_temporal_multipliers(source, target), tariff
    )


def _build_station_features(city: CityData, rules: ScoringRules) -> DataFrame:
    """Return the city's stations with their regression features and crash exposure."""
    usage = city.trips.groupBy(F.col("start_station_id").alias("station_id")).agg(
        *aliased_exprs(
            departures="count(*)", casual=f"count_if(member_casual = '{CASUAL}')"
        )
    )
    stations = materialize(build_stations(city.trips).join(usage, "station_id"))
    departures_by_location = stations.groupBy("latitude", "longitude").agg(
        *aliased_exprs(rides="sum(departures)")
    )
    nearby_departures = (
        radius_join(
            stations, departures_by_location, ["rides"], NEIGHBOURHOOD_M, GROUND
        )
        .groupBy("station_id")
        .agg(*aliased_exprs(nearby_departures="sum(rides)"))
    )
    crash_totals = risk.aggregate_crashes_by_station(city.bike_crashes, stations, rules)
    enriched = with_group_aggregates(
        risk.with_severity(risk.with_exposure(stations, crash_totals))
        .join(nearby_departures, "station_id", "left")
        .withColumn("nearby_departures", F.coalesce("nearby_departures", "departures")),
        mean_departures="avg(departures)",
        mean_nearby="avg(nearby_departures)",
    )
    return enriched.select(
        "*", *aliased_exprs(observed_crashes="accident_count", **_FEATURES)
    )


def _fit_crash_rate_sql(stations: DataFrame) -> str:
    """Fit a Poisson regression and return SQL for a station's relative crash rate, or a constant if data is insufficient."""
    stations, stats = measure(stations, informative="count_if(observed_crashes > 0)")
    if stats["informative"] <= len(_FEATURES):
        return "1D"
    regression = GeneralizedLinearRegression(
        family="poisson", labelCol="observed_crashes", regParam=0.01, tol=1e-4
    )
    model = regression.fit(
        stations.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    )
    terms = zip(model.coefficients, _FEATURES, strict=True)
    return f"exp({' + '.join(f'{weight}D * {name}' for weight, name in terms)})"


def _with_prior(stations: DataFrame, relative_rate_sql: str) -> DataFrame:
    """Add prior_crashes by scaling rates to the city's crash total, accounting for its base rate and observation period."""
    scale_sql = f"(sum(observed_crashes) + 1) / sum({relative_rate_sql})"
    return with_group_aggregates(stations, level=scale_sql).withColumn(
        "prior_crashes", F.expr(f"level * {relative_rate_sql}")
    )


def _blend_temporal_multipliers(source: CityData, target: CityData) -> DataFrame:
    prior_counts = temporal_multipliers(source.bike_crashes).selectExpr(
        *WEEK_CELL,
        f"coalesce(temporal_multiplier, 1D) * {PRIOR_CRASH_COUNT} / 168 AS borrowed",
    )
    return fill_grid(prior_counts, week_cell_counts(target.bike_crashes)).selectExpr(
        *WEEK_CELL,
        "accident_count",
        "(accident_count + borrowed) / avg(accident_count + borrowed) OVER () AS temporal_multiplier",
    )
