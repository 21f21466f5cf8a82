"""Save the exploratory analysis tables for trips and bicycle crashes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pedalcover.config import CrashScope, DurationLimits
from pedalcover.jobs.layout import Output
from pedalcover.operators.crashes import bike_ids_in_scope, clean_dated_crashes
from pedalcover.operators.trips import (
    clean_trips,
    has_plausible_duration,
    with_duration,
)
from pedalcover.reports import crashes as crash_reports
from pedalcover.reports import trips as trip_reports
from pedalcover.sources.schemas import CRASH_COLUMNS, TRIP_COLUMNS
from pedalcover.sources.store import Snapshot

TRIP_REPORTS = {
    "rider_segments": trip_reports.rider_segments,
    "hour_profile": partial(trip_reports.trip_profile, slot="hour_of_day"),
    "weekday_profile": trip_reports.weekday_profile,
    "month_profile": partial(trip_reports.trip_profile, slot="month"),
    "top_start_stations": trip_reports.top_start_stations,
    "station_activity": trip_reports.station_activity,
}
CRASH_REPORTS = {
    "casualty_totals": crash_reports.casualty_totals,
    "by_borough": crash_reports.by_borough,
    "by_hour": crash_reports.by_hour,
    "by_weekday": crash_reports.by_weekday,
}


def explore_trips(
    trips: DataFrame, output_dir: str, limits: DurationLimits = DurationLimits()
) -> Snapshot:
    """Save clean_trips and the trip reports, and count the rows dropped by the duration and coordinate filters.

    Timestamps are parsed once. Each report reads only the columns it needs from the saved table.
    """
    observation = Observation()
    observed_df = with_duration(trips.select(*TRIP_COLUMNS)).observe(
        observation,
        F.count("*").alias("loaded"),
        F.count_if(has_plausible_duration(limits)).alias("timely"),
    )
    with Output.TRIP_EXPLORATION.store(trips.sparkSession, output_dir).commit() as txn:
        txn.derive(
            txn.replace("clean_trips", clean_trips(observed_df, limits)), TRIP_REPORTS
        )
        input_count = observation.get["loaded"]
        valid_duration_count = observation.get["timely"]
        clean_count = txn.stored_rows("clean_trips")
        txn.figures = {
            "rows_read": input_count,
            "removed_for_duration": input_count - valid_duration_count,
            "removed_for_coordinates": valid_duration_count - clean_count,
            "rows_clean": clean_count,
        }
    return txn


def explore_crashes(
    crashes: DataFrame,
    vehicles: DataFrame,
    output_dir: str,
    scope: CrashScope = CrashScope(),
) -> Snapshot:
    """Save the dated_crashes and dated_bike_crashes tables and their reports, separately from the model's tables.

    Unlike the model's tables, these keep crashes whose time of day cannot be parsed.
    """
    dated_df = clean_dated_crashes(
        crashes.select(*CRASH_COLUMNS),
        bike_ids_in_scope(crashes, vehicles, scope),
        scope,
    )
    with Output.CRASH_EXPLORATION.store(
        crashes.sparkSession, output_dir
    ).commit() as txn:
        bike_crashes = txn.replace("dated_crashes", dated_df).filter("is_bike_crash")
        txn.derive(txn.replace("dated_bike_crashes", bike_crashes), CRASH_REPORTS)
        txn.figures = txn.read("casualty_totals").first().asDict()
    return txn
