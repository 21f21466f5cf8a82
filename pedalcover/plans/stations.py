"""Queries for the station network and station risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.jobs import preprocess, scoring
from pedalcover.jobs.layout import Output
from pedalcover.operators import station_risk as risk
from pedalcover.operators import stations
from pedalcover.operators.staging import run_concurrently, new_scratch_folder
from pedalcover.plans.crashes import merge_crash_amendments
from pedalcover.plans.study import Study
from pedalcover.reports import stations as reports


def run_jobs_through_scoring(study: Study) -> str:
    """Run the preprocessing and scoring jobs in a new scratch folder and return its path."""
    output_dir = new_scratch_folder(study.spark, "scoring")
    crashes = study.table("crashes")
    vehicles = study.table("crash_vehicles")
    preprocess.preprocess(study.trips, crashes, vehicles, output_dir, study.scope)
    scoring.score_stations(study.trips, output_dir, study.rules)
    return output_dir


def build_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the station table, deduplicated by station name."""
    trips = Study(spark, data_dir).trips
    return preprocess.build_stations(trips, new_scratch_folder(spark, "stations")).read(
        "stations"
    )


def station_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each start station ID to its canonical station, with ride counts for dropped IDs."""
    return stations.station_aliases(
        stations.build_start_docks(Study(spark, data_dir).trips)
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs by physical station, following ID and name changes transitively."""
    return stations.group_linked_station_ids(Study(spark, data_dir).trips)


def station_crash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned crash to every station within 250 metres."""
    return risk.join_crashes_to_stations(
        *Study(spark, data_dir).together("clean_crashes", "stations")
    ).select(
        "station_id",
        "collision_id",
        "distance_m",
        "is_bike_narrow",
        "cyclist_casualties",
        "persons_injured",
    )


def station_local_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's crash exposure, severity ratios and local risk score."""
    return Study(spark, data_dir).local_risk.select(
        "station_id", *risk.EXPOSURE_COLUMNS, *risk.SEVERITY_COLUMNS, "local_risk_score"
    )


def score_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing and scoring and return the saved station risk table."""
    output_dir = run_jobs_through_scoring(Study(spark, data_dir))
    return Output.STATION_RISK.store(spark, output_dir).read("station_risk")


def refresh_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stations, refresh the saved scores with the crash amendments, and return the comparison."""
    study = Study(spark, data_dir)
    output_dir, amended_crashes = run_concurrently(
        spark,
        lambda: run_jobs_through_scoring(study),
        lambda: merge_crash_amendments(spark, data_dir),
    )
    store = scoring.refresh_station_risk(
        amended_crashes, study.table("crash_vehicles"), output_dir
    )
    return store.read("changes")


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each station's destination risk by destination station."""
    return risk.station_flows(*Study(spark, data_dir).together("routes", "local_risk"))


def multi_hop_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station risk propagated through the full flow network, alongside the one-hop score."""
    study = Study(spark, data_dir)
    routes, local_risk = study.together("routes", "local_risk")
    one_hop_risk, multi_hop_risk = run_concurrently(
        spark,
        lambda: study.station_risk,
        lambda: risk.network_risk(local_risk, risk.station_flows(routes, local_risk)),
    )
    return one_hop_risk.select("station_id", "local_risk_score", "risk_score").join(
        multi_hop_risk, "station_id"
    )


def station_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and the high-risk station share for the local and blended scores."""
    return reports.score_summary(Study(spark, data_dir).station_risk)


def destination_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the change in station scores from blending in destination risk."""
    return reports.destination_lift(Study(spark, data_dir).station_risk)


def station_risk_tiers(
    spark: SparkSession, data_dir: str, thresholds: tuple[float, float] | None = None
) -> DataFrame:
    """Classify each station as low, medium or high risk, using quartiles or fixed thresholds."""
    study = Study(spark, data_dir)
    return reports.risk_map(
        risk.with_tiers(study.station_risk, thresholds) if thresholds else study.tiers
    )


def top_risk_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk stations with their crash metrics."""
    return reports.top_risk_stations(Study(spark, data_dir).station_risk)


def station_risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of the blended station scores."""
    return reports.score_histogram(Study(spark, data_dir).station_risk)


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of crash exposure by cumulative share of stations."""
    return reports.risk_concentration(Study(spark, data_dir).local_risk)


def radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute local scores with alternative radii and with true ground distance."""
    return reports.radius_sensitivity(
        *Study(spark, data_dir).together("stations", "crash_facts")
    )


def yearly_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current stations against each year of the crash history."""
    return reports.compute_yearly_risk(
        *Study(spark, data_dir).together("stations", "crash_history")
    )


def station_time_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly crash profile with the citywide profile."""
    study = Study(spark, data_dir)
    stations_df, temporal = study.together("stations", "temporal")
    return reports.compute_hourly_profiles(
        stations_df, study.crash_facts.filter("is_bike_crash"), temporal
    )


def station_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summer and winter bicycle crash counts near each station across all years."""
    return reports.compute_seasonality(
        *Study(spark, data_dir).together("stations", "bike_history")
    )
