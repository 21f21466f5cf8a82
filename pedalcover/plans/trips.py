"""Queries that depend only on the trip log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.jobs import explore, repair
from pedalcover.operators import multipliers, trips
from pedalcover.operators.staging import new_scratch_folder
from pedalcover.plans.study import Study
from pedalcover.reports import funnels
from pedalcover.reports import trips as reports
from pedalcover.sources.tables import table_path


def explore_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip exploration job and return the cleaned trips with their time features."""
    output_dir = new_scratch_folder(spark, "explore-trips")
    return explore.explore_trips(Study(spark, data_dir).trips, output_dir).read(
        "clean_trips"
    )


def repair_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rides and map undocked or renumbered endpoints to stations that the model can price."""
    store = repair.repair_trips(
        Study(spark, data_dir).trips, new_scratch_folder(spark, "repair")
    )
    return store.read("rides").select(
        "ride_id",
        "source_file",
        "started_at",
        "ended_at",
        "member_casual",
        "filing_count",
        "start_station",
        "start_match",
        "end_station",
        "end_match",
    )


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's parsed timestamps, duration and the features available at its start."""
    # Read with the source schema, since the time columns may be strings or timestamps.
    return trips.with_features(
        spark.read.parquet(table_path(data_dir, "trips"))
    ).select(
        "ride_id",
        "started_at",
        "ended_at",
        "duration_min",
        "hour_of_day",
        "day_of_week",
        "month",
        "is_rush_hour",
        "user_type_encoded",
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance between each ride's start and end points."""
    return trips.with_distance(Study(spark, data_dir).trips).select(
        "ride_id", "start_station_id", "end_station_id", "distance_km"
    )


def trip_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips remaining after each exploration, flow and pricing filter."""
    study = Study(spark, data_dir)
    return funnels.build_trip_funnel(study.trips, study.stations)


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, trip share and median duration per rider type."""
    return reports.rider_segments(Study(spark, data_dir).clean_trips)


def trip_profile_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip distribution by hour of day for each rider type."""
    return reports.trip_profile(Study(spark, data_dir).clean_trips, "hour_of_day")


def trip_profile_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip distribution by day of week for each rider type."""
    return reports.weekday_profile(Study(spark, data_dir).clean_trips)


def trip_profile_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip distribution by month for each rider type."""
    return reports.trip_profile(Study(spark, data_dir).clean_trips, "month")


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start station's trip volume, casual rider share and coordinates for the density map."""
    return reports.station_activity(Study(spark, data_dir).clean_trips)


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest start stations."""
    return reports.top_start_stations(Study(spark, data_dir).clean_trips)


def rider_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider type's multiplier: its median duration divided by the median of all priced rides."""
    fitted_multipliers = multipliers.rider_multipliers(
        Study(spark, data_dir).station_trips
    )
    return fitted_multipliers.select(*multipliers.RIDER_COLUMNS)


def bike_type_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rider multiplier by rider type and bike type (electric or classic)."""
    segment_cols = ("member_casual", "rideable_type")
    return multipliers.rider_multipliers(
        Study(spark, data_dir).station_trips, segment_cols
    ).selectExpr(
        *segment_cols,
        "trip_count",
        "median_min",
        "rider_multiplier AS segment_multiplier",
    )


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of ride durations for casual riders and members."""
    study = Study(spark, data_dir)
    return reports.duration_density(study.clean_trips, study.station_trips)


def approx_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate duration quartiles per month and rider type to monitor rider multiplier drift."""
    return reports.estimate_duration_quartiles(Study(spark, data_dir).clean_trips)


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts per monthly archive to detect incomplete or duplicate loads."""
    return reports.estimate_distinct_counts(Study(spark, data_dir).trips)
