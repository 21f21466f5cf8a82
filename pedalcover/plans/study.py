"""Analysis context for a data directory that computes each intermediate result at most once."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pedalcover.config import CrashScope, ScoringRules, Tariff
from pedalcover.operators import (
    crashes,
    multipliers,
    pilot,
    portfolio,
    station_risk,
    stations,
    trips,
)
from pedalcover.operators.pricing import PricingModel
from pedalcover.operators.staging import run_concurrently, materialize
from pedalcover.sources.tables import read_table

# Cleaned crash columns required by the spatial and temporal models.
_CRASH_FACT_COLUMNS = (
    "collision_id",
    "latitude",
    "longitude",
    "crash_dt",
    "is_bike_crash",
    "is_bike_narrow",
    "cyclist_casualties",
    "persons_injured",
)


def _thread_safe_cached_property(compute: Callable[[Study], Any]) -> property:
    """Like cached_property, but uses a lock so that concurrent callers share one computation."""

    def getter(study: Study) -> Any:
        with study._locks[compute]:
            if compute not in study._results:
                study._results[compute] = compute(study)
        return study._results[compute]

    return property(getter, doc=compute.__doc__)


class Study:
    """Lazily computed, cached tables and pricing model for a data directory.

    Reuse an instance to run several reports without refitting. Results are not persisted across
    runs; use the jobs package for that.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        scope: CrashScope = CrashScope(),
        rules: ScoringRules = ScoringRules(),
        tariff: Tariff = Tariff(),
    ) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.scope = scope
        self.rules = rules
        self.tariff = tariff
        self._locks: dict[object, threading.Lock] = defaultdict(threading.Lock)
        self._results: dict[object, Any] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def together(self, *names: str) -> list[Any]:
        """Compute the named properties concurrently and return their values."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    @_thread_safe_cached_property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @_thread_safe_cached_property
    def clean_trips(self) -> DataFrame:
        return trips.clean_trips(self.trips)

    @_thread_safe_cached_property
    def months(self) -> int:
        """The number of monthly archives in the trip log."""
        return portfolio.count_months_covered(self.trips)

    @_thread_safe_cached_property
    def routes(self) -> DataFrame:
        """Trip counts per origin-destination pair of station IDs."""
        return materialize(trips.route_counts(self.trips))

    @_thread_safe_cached_property
    def stations(self) -> DataFrame:
        return materialize(stations.build_stations(self.trips))

    @_thread_safe_cached_property
    def station_trips(self) -> DataFrame:
        """Raw trip records that are eligible for pricing."""
        return stations.filter_priceable_trips(self.trips, self.stations)

    @_thread_safe_cached_property
    def bike_ids(self) -> DataFrame:
        """IDs of collisions with a bicycle in the vehicle table."""
        return materialize(crashes.bike_collision_ids(self.table("crash_vehicles")))

    @_thread_safe_cached_property
    def bike_ids_in_scope(self) -> DataFrame:
        return materialize(
            crashes.bike_ids_in_scope(
                self.table("crashes"), self.table("crash_vehicles"), self.scope
            )
        )

    @_thread_safe_cached_property
    def clean_crashes(self) -> DataFrame:
        return crashes.clean_crashes(
            self.table("crashes"), self.bike_ids_in_scope, self.scope
        )

    @_thread_safe_cached_property
    def crash_facts(self) -> DataFrame:
        """Cleaned crashes, materialized with only the columns needed for scoring."""
        return _materialize_crash_facts(self.clean_crashes)

    @_thread_safe_cached_property
    def bike_crashes(self) -> DataFrame:
        return self.clean_crashes.filter("is_bike_crash")

    @_thread_safe_cached_property
    def dated_bike_crashes(self) -> DataFrame:
        """Bicycle crashes for exploratory analysis, including those with an unparseable time."""
        dated_crashes = crashes.clean_dated_crashes(
            self.table("crashes"), self.bike_ids_in_scope, self.scope
        )
        return dated_crashes.filter("is_bike_crash")

    @_thread_safe_cached_property
    def crash_history(self) -> DataFrame:
        """Same as crash_facts, but across all years."""
        return _materialize_crash_facts(self._every_year())

    @_thread_safe_cached_property
    def bike_history(self) -> DataFrame:
        """Bicycle crashes across all years."""
        return _materialize_crash_facts(self._every_year().filter("is_bike_crash"))

    @_thread_safe_cached_property
    def local_risk(self) -> DataFrame:
        """Stations with their crash exposure and local score."""
        return materialize(
            station_risk.local_risk(
                *self.together("stations", "crash_facts"), self.rules
            )
        )

    @_thread_safe_cached_property
    def station_risk(self) -> DataFrame:
        """Stations with their local, destination and blended scores."""
        return materialize(
            station_risk.with_destination_risk(
                *self.together("local_risk", "routes"), self.rules
            )
        )

    @_thread_safe_cached_property
    def tiers(self) -> DataFrame:
        """The station risk table with quartile tiers."""
        return station_risk.with_quartile_tiers(self.station_risk)

    @_thread_safe_cached_property
    def temporal(self) -> DataFrame:
        """Temporal multipliers by hour and weekday."""
        return materialize(
            multipliers.temporal_multipliers(self.crash_facts.filter("is_bike_crash"))
        )

    @_thread_safe_cached_property
    def weather_hours(self) -> DataFrame:
        """Hourly weather flags for the year in scope."""
        return materialize(
            multipliers.hourly_weather(self.table("weather_hours"), self.scope.year)
        )

    @_thread_safe_cached_property
    def model(self) -> PricingModel:
        """The pricing model, fitted on all trips."""
        return PricingModel.fit(
            self.trips, *self.together("station_risk", "temporal"), self.tariff
        )

    @_thread_safe_cached_property
    def priced_trips(self) -> DataFrame:
        """Trips from known stations with their rating factors and premium. Not materialized."""
        return self.model.price(self.trips)

    @_thread_safe_cached_property
    def ride_outcomes(self) -> DataFrame:
        """Amounts paid for each ride insured in the pilot."""
        return materialize(
            pilot.ride_outcomes(self.table("ride_policies"), self.table("ride_claims"))
        )

    def _every_year(self) -> DataFrame:
        scope = replace(self.scope, year=None)
        return crashes.clean_crashes(self.table("crashes"), self.bike_ids, scope)


def _materialize_crash_facts(clean_crashes: DataFrame) -> DataFrame:
    return materialize(
        crashes.with_scoring_flags(clean_crashes).select(*_CRASH_FACT_COLUMNS)
    )
