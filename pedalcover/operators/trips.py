"""Parsing, cleaning and feature extraction for the trip log, without shuffling trip-level rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.config import CASUAL, DurationLimits
from pedalcover.functions import geo, times
from pedalcover.functions.numbers import all_present
from pedalcover.operators.columns import with_columns_once

COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")


def has_start() -> Column:
    """Check for a start station ID and coordinates. Only such trips are used for stations and premiums."""
    return F.expr("start_station_id IS NOT NULL") & all_present(
        "start_lat", "start_lng"
    )


def has_plausible_duration(limits: DurationLimits = DurationLimits()) -> Column:
    return F.col("duration_min").between(limits.shortest_min, limits.longest_min)


def is_casual() -> Column:
    """Return 1 for an exact match on the casual rider type, 0 for other types and null for a null type."""
    return F.expr(f"int(member_casual = '{CASUAL}')")


def union_monthly_trips(monthly_trips: Iterable[DataFrame]) -> DataFrame:
    """Union monthly trip logs by column name, without deduplicating rides."""
    return reduce(DataFrame.unionByName, monthly_trips)


def with_parsed_times(trips: DataFrame, *columns: str) -> DataFrame:
    """Convert the given string or timestamp columns to wall-clock timestamps (timestamp_ntz)."""
    dtypes = dict(trips.dtypes)
    parsed_columns = {
        name: (
            times.parse_trip_time(name)
            if dtypes[name] == "string"
            else F.col(name).cast("timestamp_ntz")
        )
        for name in columns
        if dtypes[name] != "timestamp_ntz"
    }
    return with_columns_once(trips, parsed_columns)


def with_duration(trips: DataFrame) -> DataFrame:
    """Parse both timestamps and add duration_min from whole elapsed seconds. It may be negative."""
    parsed_trips = with_parsed_times(trips, "started_at", "ended_at")
    return parsed_trips.withColumn(
        "duration_min", times.elapsed_seconds("started_at", "ended_at") / 60
    )


def with_start_parts(trips: DataFrame) -> DataFrame:
    """Parse started_at and add its hour_of_day, day_of_week and month."""
    return with_parsed_times(trips, "started_at").withColumns(
        {
            "hour_of_day": F.hour("started_at"),
            "day_of_week": times.day_of_week("started_at"),
            "month": F.month("started_at"),
        }
    )


def with_features(trips: DataFrame) -> DataFrame:
    """Add the duration, plus the time and rider type features available when a ride starts."""
    return with_start_parts(with_duration(trips)).withColumns(
        {
            "is_rush_hour": times.is_rush_hour("hour_of_day").cast("int"),
            "user_type_encoded": is_casual(),
        }
    )


def with_distance(trips: DataFrame) -> DataFrame:
    """Add distance_km, the great-circle distance from start to end."""
    return trips.withColumn("distance_km", geo.great_circle_m(*COORDINATES) / 1000)


def clean_trips(
    trips: DataFrame, limits: DurationLimits = DurationLimits()
) -> DataFrame:
    """Keep trips with a plausible duration and complete coordinates, and add time features and is_casual.

    This subset is for exploratory analysis only. Pricing keeps rides of any duration.
    """
    trips_with_duration = with_duration(trips.filter(all_present(*COORDINATES)))
    return with_start_parts(
        trips_with_duration.filter(has_plausible_duration(limits))
    ).withColumn("is_casual", is_casual())


def route_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trip_count for each origin-destination pair of station IDs, within each `by` group."""
    routes = trips.filter("start_station_id IS NOT NULL AND end_station_id IS NOT NULL")
    return routes.groupBy(*by, "start_station_id", "end_station_id").agg(
        F.count("*").alias("trip_count")
    )
