"""Queries on the pilot's policies, claims and GPS tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.jobs.claims import prefill_intake
from pedalcover.jobs.sales import reconcile_policies
from pedalcover.operators import accounts, hotspots, pilot
from pedalcover.operators.staging import new_scratch_folder
from pedalcover.plans.study import Study


def opt_in_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and assumed opt-in rates by station tier, daypart and rider type."""
    study = Study(spark, data_dir)
    return pilot.opt_in_rates(
        *study.together("priced_trips", "tiers"), study.table("ride_policies")
    )


def pilot_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual claim frequency and loss ratio by month of sale."""
    study = Study(spark, data_dir)
    return pilot.loss_ratios(study.table("ride_policies"), study.table("ride_claims"))


def premium_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the pilot's paid claims by model premium band to check whether price tracks risk."""
    return pilot.premium_adequacy(
        *Study(spark, data_dir).together("priced_trips", "ride_outcomes")
    )


def recalibrated_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the assumed business case with one recalibrated to the pilot's opt-in rates and losses."""
    study = Study(spark, data_dir)
    priced_trips, outcomes, months = study.together(
        "priced_trips", "ride_outcomes", "months"
    )
    return pilot.recalibrated_economics(priced_trips, outcomes, months).select(
        "basis",
        "casual_opt_in",
        "member_opt_in",
        "avg_premium",
        "loss_per_trip",
        "open_claims",
        "insured_trips",
        "written_premium",
        "claims_cost",
        "net",
        "loss_ratio",
        "margin",
    )


def claim_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each claim's reported location is near the ride's GPS track, to flag possible fraud."""
    study = Study(spark, data_dir)
    return pilot.check_claim_locations(
        study.table("ride_claims"),
        study.table("ride_policies"),
        study.table("ride_tracks"),
    )


def route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bicycle crashes along the full route of each tracked ride."""
    study = Study(spark, data_dir)
    return hotspots.route_risk(
        study.table("ride_tracks"), hotspots.heat_grid(study.bike_crashes)
    )


def track_exposure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance ridden and crashes per kilometre by grid cell, to separate risk from traffic volume."""
    study = Study(spark, data_dir)
    return hotspots.exposure_map(
        study.table("ride_tracks"), hotspots.heat_grid(study.bike_crashes)
    )


def prefill_claim_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefill each claim's intake record with its ride, ride times and the rider's last known position."""
    tables = map(
        Study(spark, data_dir).table,
        ("ride_claims", "ride_policies", "trips", "ride_tracks"),
    )
    return prefill_intake(*tables, new_scratch_folder(spark, "intake")).read("intake")


def reconcile_policy_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every policy sold against the trip log and the model's premium."""
    study = Study(spark, data_dir)
    output_dir = new_scratch_folder(spark, "sales")
    return reconcile_policies(
        study.table("ride_policies"), study.trips, study.model, output_dir
    ).read("policies")


def reserve_late_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incurred but not reported (IBNR) reserves so that recent months' losses are not understated."""
    study = Study(spark, data_dir)
    return accounts.estimate_ibnr_reserves(
        study.table("ride_policies"), study.table("ride_claims")
    )
