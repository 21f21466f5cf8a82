"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pedalcover.jobs.pricing import load_model
from pedalcover.operators.staging import new_scratch_folder
from pedalcover.plans.pricing import run_jobs_through_model_freeze
from pedalcover.plans.study import Study
from pedalcover.sources.store import TableStore
from pedalcover.sources.tables import read_table, stream_table
from pedalcover.streaming import counts, exposure, matches, quotes


def stream_ride_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote each ride as it starts, using the frozen pricing model."""
    model = load_model(spark, run_jobs_through_model_freeze(Study(spark, data_dir)))
    output_dir = new_scratch_folder(spark, "quotes")
    quotes.quote_rides(
        stream_table(spark, data_dir, "trips"), model, output_dir
    ).awaitTermination()
    return quotes.read_quotes(spark, output_dir)


def stream_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily departure counts per station from the trip stream."""
    output_dir = new_scratch_folder(spark, "departures")
    counts.count_departures(
        stream_table(spark, data_dir, "trips"), output_dir
    ).awaitTermination()
    return TableStore(spark, output_dir).read("departures")


def stream_temporal_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hour-by-weekday multipliers from the crash report stream."""
    output_dir = new_scratch_folder(spark, "multipliers")
    counts.track_temporal_multipliers(
        stream_table(spark, data_dir, "crashes"),
        partial(read_table, spark, data_dir, "crash_vehicles"),
        output_dir,
    ).awaitTermination()
    return TableStore(spark, output_dir).read("multipliers")


def stream_station_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's crash exposure from a stream of crash inserts, updates and deletes."""
    study = Study(spark, data_dir)
    output_dir = new_scratch_folder(spark, "exposure")
    exposure.track_station_exposure(
        stream_table(spark, data_dir, "crash_amendments"),
        study.table("crashes"),
        study.table("crash_vehicles"),
        study.stations,
        output_dir,
        stream_table(spark, data_dir, "crash_vehicles"),
    ).awaitTermination()
    return TableStore(spark, output_dir).read("exposure")


def stream_crash_trip_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the bicycle crash stream to the ride stream by time and proximity."""
    output_dir = new_scratch_folder(spark, "matches")
    matches.match_crashes_to_rides(
        stream_table(spark, data_dir, "trips"),
        stream_table(spark, data_dir, "crashes"),
        partial(read_table, spark, data_dir, "crash_vehicles"),
        output_dir,
    ).awaitTermination()
    return TableStore(spark, output_dir).read("matches").drop("crash_day")


def stream_premium_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily ledger of policies sold and the operator's share, deduplicating redelivered sales."""
    output_dir = new_scratch_folder(spark, "ledger")
    policies = stream_table(spark, data_dir, "ride_policies")
    counts.track_premium_ledger(policies, output_dir).awaitTermination()
    return TableStore(spark, output_dir).read("ledger")
