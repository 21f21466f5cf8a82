"""Queries on the collision records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.jobs import amendments, explore, preprocess
from pedalcover.operators import crashes, hotspots, multipliers
from pedalcover.operators.staging import (
    run_concurrently,
    materialize,
    new_scratch_folder,
)
from pedalcover.plans.study import Study
from pedalcover.reports import crashes as reports
from pedalcover.reports import funnels


def preprocess_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run crash preprocessing and return the study year's cleaned crashes with their bicycle flags."""
    study = Study(spark, data_dir)
    snapshot = preprocess.preprocess_crashes(
        study.table("crashes"),
        study.table("crash_vehicles"),
        new_scratch_folder(spark, "preprocess"),
    )
    return snapshot.read("clean_crashes")


def explore_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run crash exploration and return the study year's crashes, including those with unparseable times."""
    study = Study(spark, data_dir)
    snapshot = explore.explore_crashes(
        study.table("crashes"),
        study.table("crash_vehicles"),
        new_scratch_folder(spark, "explore-crashes"),
    )
    return snapshot.read("dated_crashes")


def merge_crash_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the crash history, merge all amendments into it and return the current records."""
    study = Study(spark, data_dir)
    output_dir = new_scratch_folder(spark, "amendments")
    amendments.store_crash_history(study.table("crashes"), output_dir)
    amendments.merge_amendments(study.table("crash_amendments"), output_dir)
    return amendments.read_current_crashes(spark, output_dir)


def crash_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collisions left after each filter, from the full history to the study year's bicycle crashes."""
    study = Study(spark, data_dir)
    return funnels.build_crash_funnel(study.table("crashes"), study.bike_ids)


def bike_test_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the three bicycle involvement rules disagree and the casualties each one misses."""
    return reports.bike_test_agreement(Study(spark, data_dir).clean_crashes)


def crash_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every geocoded collision to Web Mercator coordinates."""
    points = crashes.project_to_web_mercator(Study(spark, data_dir).table("crashes"))
    return points.select("collision_id", "latitude", "longitude", "x", "y")


def cyclist_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the study year's bicycle crashes and the cyclists injured and killed in them."""
    return reports.casualty_totals(Study(spark, data_dir).dated_bike_crashes)


def crashes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the study year's bicycle crashes by borough."""
    return reports.by_borough(Study(spark, data_dir).dated_bike_crashes)


def crashes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the study year's bicycle crashes by hour of day."""
    return reports.by_hour(Study(spark, data_dir).dated_bike_crashes)


def crashes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the study year's bicycle crashes by day of week."""
    return reports.by_weekday(Study(spark, data_dir).dated_bike_crashes)


def temporal_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk multiplier for each hour and weekday from the study year's bicycle crashes."""
    return multipliers.temporal_multipliers(Study(spark, data_dir).bike_crashes)


def temporal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the temporal multipliers into an hour-by-weekday matrix and include their range."""
    return reports.temporal_matrix(temporal_multipliers(spark, data_dir))


def weather_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk multipliers for wet, dry, freezing and mild hours."""
    study = Study(spark, data_dir)
    return multipliers.weather_multipliers(
        *study.together("bike_crashes", "weather_hours")
    )


def daily_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bicycle crashes relative to daily trip volume."""
    study = Study(spark, data_dir)
    return reports.daily_risk_index(study.bike_crashes, study.clean_trips)


def crash_heat_grid(
    spark: SparkSession, data_dir: str, cell_m: float = hotspots.CELL_SIZE_M
) -> DataFrame:
    """Count bicycle crashes per square grid cell for the heat map."""
    return hotspots.heat_grid(Study(spark, data_dir).bike_crashes, cell_m)


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of grid cells with high bicycle crash density, with their severity and stations."""
    study = Study(spark, data_dir)
    grid, stations = run_concurrently(
        spark,
        lambda: materialize(hotspots.heat_grid(study.bike_crashes)),
        lambda: study.stations,
    )
    return hotspots.find_hotspots(grid, stations)
