"""Queries that read from a landing directory of ZIP archives and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.jobs import ingest, pricing, study_reports
from pedalcover.jobs.full_run import BatchPipeline, full_run
from pedalcover.jobs.layout import Output
from pedalcover.operators.staging import run_concurrently, new_scratch_folder
from pedalcover.plans.pricing import run_jobs_through_model_freeze
from pedalcover.plans.study import Study
from pedalcover.sources.schemas import CRASH_COLUMNS, VEHICLE_COLUMNS


def ingest_trip_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the study year's trip archives and return the trips table."""
    return ingest.ingest_trips(
        spark, landing_dir, new_scratch_folder(spark, "ingest")
    ).read("trips")


def ingest_crash_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the crash exports and return the crashes table."""
    snapshot = ingest.ingest_crashes(
        spark, landing_dir, new_scratch_folder(spark, "ingest")
    )
    return snapshot.read("crashes").select(*CRASH_COLUMNS)


def ingest_vehicle_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the vehicle exports and return the vehicles table."""
    snapshot = ingest.ingest_vehicles(
        spark, landing_dir, new_scratch_folder(spark, "ingest")
    )
    return snapshot.read("vehicles").select(*VEHICLE_COLUMNS)


def full_run_from_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the full pipeline on the landing files and return the premium factors by hour and weekday."""
    output_dir = new_scratch_folder(spark, "full-run")
    full_run(spark, landing_dir, output_dir)
    return Output.PREMIUMS.store(spark, output_dir).read("factor_decomposition")


def publish_study_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish the study reports from the landing files and return the sorted reports' numeric values, unpivoted."""
    return study_reports.unpivot_reports(
        BatchPipeline(
            spark, landing_dir, new_scratch_folder(spark, "study")
        ).publish_reports()
    )


def price_new_trips(spark: SparkSession, landing_dir: str, data_dir: str) -> DataFrame:
    """Fit and freeze a model on `data_dir` and return the pricing outcome of every ride in `landing_dir`."""
    output_dir, new_trips = run_concurrently(
        spark,
        lambda: run_jobs_through_model_freeze(Study(spark, data_dir)),
        lambda: ingest_trip_archives(spark, landing_dir),
    )
    snapshot = pricing.price_new_trips(new_trips, output_dir)
    return (
        snapshot.read("priced_trips")
        .union(snapshot.read("quarantine"))
        .select(
            "file_path",
            "ride_id",
            "start_station_id",
            "member_casual",
            "outcome",
            "trip_risk_raw",
            "premium_usd",
        )
    )
