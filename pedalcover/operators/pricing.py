"""Pricing model: trip risk is the product of the station risk score and the temporal and rider multipliers.

Fitting scans the trips once and produces three small lookup tables and the min and max raw risk. Pricing
then needs only lookup joins and arithmetic, and is identical for historical, new and streaming trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.config import MODEL_YEAR, RIDER_TYPES, Tariff
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import double, min_max_scale
from pedalcover.operators import multipliers
from pedalcover.operators.grids import WEEK_CELL
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import materialize, measure
from pedalcover.operators.trips import has_start, with_duration, with_start_parts

PRICED_COLUMNS = (
    "ride_id",
    "started_at",
    "start_station_id",
    "member_casual",
    "hour_of_day",
    "day_of_week",
    "start_station_risk_score",
    "start_bike_severity",
    "start_bike_accident_rate",
    "temporal_multiplier",
    "rider_multiplier",
    "trip_risk_raw",
    "trip_risk_score",
    "premium_usd",
)

# Quote outcomes, in evaluation order.
NO_START = "no_start"
UNKNOWN_STATION = "unknown_station"
UNKNOWN_RIDER_TYPE = "unknown_rider_type"
PRICED = "priced"

_START_JOIN_KEY = {"start_station_id": "station_id"}
_START_COLUMNS = {
    "start_station_risk_score": "risk_score",
    "start_bike_severity": "bike_severity",
    "start_bike_accident_rate": "bike_accident_rate",
}
_STATION_TIME_RISK_SQL = "start_station_risk_score * temporal_multiplier"


def premium_cents(score: Column, tariff: Tariff = Tariff()) -> Column:
    """Convert a risk score to a premium in whole cents, rounding half up.

    The epsilon prevents floating-point error from rounding a half cent down.
    """
    dollars = tariff.base_usd + tariff.loading_usd * score
    clipped = F.least(
        F.greatest(dollars, double(tariff.min_usd)), double(tariff.max_usd)
    )
    return F.when(score.isNotNull(), F.floor(100 * clipped + 0.5 + 1e-7).cast("int"))


def risk_counts(
    trips: DataFrame,
    station_risk: DataFrame,
    temporal: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `duration_counts` and min/max risk by rider type and at_station for trips that pass `has_start`.

    These aggregates are all the trip data needed to fit the model. `by` lists grouping columns, present in
    all three tables, that separate the data for independent fits.
    """
    join_keys = {**{key: key for key in by}, **_START_JOIN_KEY}
    lookup_columns = {**_START_COLUMNS, "at_station": "station_id"}
    joined = lookup_join(
        trips.filter(has_start()), station_risk, join_keys, lookup_columns, "left"
    )
    key_casts = {
        name: F.col(name).cast(temporal.schema[name].dataType) for name in WEEK_CELL
    }
    enriched = _with_temporal_multiplier(
        with_start_parts(with_duration(joined)).withColumns(key_casts), temporal, by
    )
    enriched = enriched.withColumns(
        {
            "risk": F.expr(_STATION_TIME_RISK_SQL),
            "at_station": F.expr("at_station IS NOT NULL"),
        }
    )
    return multipliers.duration_counts(
        enriched, [*by, "member_casual", "at_station"], ["risk"]
    )


@dataclass(frozen=True)
class PricingModel:
    """Fitted risk factors and the raw risk bounds used for min-max scaling before the tariff is applied."""

    stations: DataFrame
    temporal: DataFrame
    riders: DataFrame
    raw_low: float | None
    raw_high: float | None
    started_trips: int
    fitted_trips: int
    tariff: Tariff = Tariff()

    @classmethod
    def fit(
        cls,
        trips: DataFrame,
        station_risk: DataFrame,
        temporal: DataFrame,
        tariff: Tariff = Tariff(),
        counts: DataFrame | None = None,
    ) -> PricingModel:
        """Fit the rider multipliers and the raw risk range on the trips that can be priced.

        The range needs no second pass: the rider multiplier is constant within a rider type, so the
        bounds follow from the min and max product of the other two factors. The same pass counts
        the trips that pass `has_start`, including those at unknown stations.
        Pass `counts` to reuse precomputed `risk_counts` for the three input tables.
        """
        station_risk = materialize(station_risk)
        temporal = materialize(temporal)
        counts, count_metrics = measure(
            risk_counts(trips, station_risk, temporal) if counts is None else counts,
            started_trips="coalesce(sum(trips), 0)",
        )
        bounds_sql = "min_risk * coalesce(rider_multiplier, 1D), max_risk * coalesce(rider_multiplier, 1D)"
        riders, fit_metrics = measure(
            multipliers.rider_multipliers_from_counts(
                counts.filter("at_station"), ["member_casual"], ["risk"]
            ),
            raw_low=f"min(least({bounds_sql}))",
            raw_high=f"max(greatest({bounds_sql}))",
            fitted_trips="coalesce(sum(trip_count), 0)",
        )
        return cls(
            station_risk,
            temporal,
            riders,
            tariff=tariff,
            **count_metrics,
            **fit_metrics,
        )

    def price(self, trips: DataFrame) -> DataFrame:
        """Return the trips that start at a known station, with their risk factors, risk and premium.

        An unknown rider type fails the query. Use `quote` to flag those trips instead.
        """
        joined = lookup_join(
            trips.filter(has_start()), self.stations, _START_JOIN_KEY, _START_COLUMNS
        )
        enriched = self._with_multipliers(with_start_parts(joined))
        error_sql = "raise_error(concat('unknown rider type: ', coalesce(member_casual, 'null')))"
        validated = enriched.withColumn(
            "rider_multiplier",
            F.expr(f"IF(_known_rider, rider_multiplier, {error_sql})"),
        )
        return self._with_premium(validated.drop("_known_rider"))

    def quote(self, trips: DataFrame) -> DataFrame:
        """Return every trip with its quote outcome. Risk and premium are null unless the outcome is 'priced'."""
        joined = lookup_join(
            trips, self.stations, _START_JOIN_KEY, _START_COLUMNS, "left"
        )
        outcome = (
            F.when(~has_start(), NO_START)
            .when(F.isnull("start_station_risk_score"), UNKNOWN_STATION)
            .when(F.expr("NOT _known_rider"), UNKNOWN_RIDER_TYPE)
            .otherwise(PRICED)
        )
        quotes = self._with_multipliers(with_start_parts(joined)).withColumn(
            "outcome", outcome
        )
        return self._with_premium(
            quotes.drop("_known_rider"), only_if=f"outcome = '{PRICED}'"
        )

    def rate_card(self) -> DataFrame:
        """Return the premium for every combination of station, hour, weekday and published rider type."""
        combinations = (
            self.stations.selectExpr(
                "station_id", "risk_score AS start_station_risk_score"
            )
            .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
            .selectExpr("*", "explode(sequence(1, 7)) AS day_of_week")
            .selectExpr("*", f"explode(array{RIDER_TYPES}) AS member_casual")
        )
        return self._with_premium(
            self._with_multipliers(combinations).filter("_known_rider")
        ).select(
            "station_id", *WEEK_CELL, "member_casual", "trip_risk_raw", "premium_usd"
        )

    def _with_multipliers(self, trips: DataFrame) -> DataFrame:
        lookup_columns = {
            "rider_multiplier": "rider_multiplier",
            "_known_rider": "trip_count",
        }
        with_temporal = _with_temporal_multiplier(trips, self.temporal)
        joined = lookup_join(
            with_temporal,
            self.riders,
            ["member_casual"],
            lookup_columns,
            "left",
            null_safe=True,
        )
        return joined.withColumns(
            {
                "rider_multiplier": F.expr("coalesce(rider_multiplier, 1D)"),
                "_known_rider": F.expr("_known_rider IS NOT NULL"),
            }
        )

    def _with_premium(self, trips: DataFrame, only_if: str = "true") -> DataFrame:
        raw_risk = F.expr(
            f"IF({only_if}, {_STATION_TIME_RISK_SQL} * rider_multiplier, NULL)"
        )
        score = min_max_scale(
            F.col("trip_risk_raw"), double(self.raw_low), double(self.raw_high)
        )
        return (
            trips.withColumn("trip_risk_raw", raw_risk)
            .withColumn("trip_risk_score", score)
            .withColumn(
                "premium_cents", premium_cents(F.col("trip_risk_score"), self.tariff)
            )
            .withColumn("premium_usd", F.expr("premium_cents / 100"))
        )


def reprice_with_weather(
    priced_trips: DataFrame,
    hourly_weather: DataFrame,
    weather_multipliers: DataFrame,
    tariff: Tariff = Tariff(),
    year: int = MODEL_YEAR,
) -> DataFrame:
    """Apply the weather at trip start as a fourth risk factor and add weather_premium_usd.

    The multiplier defaults to 1 when the weather is unknown.
    """
    flagged = multipliers.with_weather(priced_trips, hourly_weather, year)
    enriched = lookup_join(
        flagged,
        weather_multipliers,
        multipliers.WEATHER_FLAGS,
        ["weather_multiplier"],
        "left",
    ).fillna(1.0, ["weather_multiplier"])
    raw_risk_sql = "trip_risk_raw * weather_multiplier"
    min_risk, max_risk = enriched.agg(
        *aliased_exprs(low=f"min({raw_risk_sql})", high=f"max({raw_risk_sql})")
    ).first()
    score = min_max_scale(F.expr(raw_risk_sql), double(min_risk), double(max_risk))
    return enriched.withColumn(
        "weather_premium_usd", premium_cents(score, tariff) / 100
    )


def _with_temporal_multiplier(
    trips: DataFrame, temporal: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    joined = lookup_join(
        trips, temporal, [*by, *WEEK_CELL], ["temporal_multiplier"], "left"
    )
    return joined.fillna(1.0, ["temporal_multiplier"])
