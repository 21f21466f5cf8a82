"""Queries on premiums and the business case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcover.config import Assumptions
from pedalcover.jobs import pricing as jobs
from pedalcover.operators import backtest, labels, multipliers, portfolio
from pedalcover.operators.grids import pivot_by_weekday
from pedalcover.operators.pricing import reprice_with_weather
from pedalcover.operators.staging import new_scratch_folder
from pedalcover.plans.stations import run_jobs_through_scoring
from pedalcover.plans.study import Study
from pedalcover.reports import premiums as reports


def run_jobs_through_model_freeze(study: Study) -> str:
    """Run the jobs up to and including the model freeze in a new scratch directory and return its path."""
    output_dir = run_jobs_through_scoring(study)
    jobs.fit_model(study.trips, output_dir, study.tariff)
    return output_dir


def price_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's premium from its start station, hour, weekday and rider type."""
    study = Study(spark, data_dir)
    return jobs.price_trips(study.trips, run_jobs_through_scoring(study))


def publish_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze the model and publish its premium for every station, hour, weekday and rider type."""
    return jobs.publish_rate_card(
        spark, run_jobs_through_model_freeze(Study(spark, data_dir))
    ).read("rate_card")


def price_trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each ride with the weather at its start time as a fourth factor."""
    study = Study(spark, data_dir)
    priced_trips, weather_hours = study.together("priced_trips", "weather_hours")
    weather_multipliers = multipliers.weather_multipliers(
        study.crash_facts.filter("is_bike_crash"), weather_hours
    )
    return reprice_with_weather(
        priced_trips, weather_hours, weather_multipliers
    ).select(
        "ride_id",
        "started_at",
        *multipliers.WEATHER_FLAGS,
        "weather_multiplier",
        "premium_usd",
        "weather_premium_usd",
    )


def portfolio_economics(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Compute annual written premium, claims, costs and the insurer's margin."""
    volumes = _quoted_trip_volumes(Study(spark, data_dir))
    snapshot = jobs.save_business_case(
        volumes, new_scratch_folder(spark, "portfolio"), assumptions, stress_test=False
    )
    return snapshot.read("economics").select(*portfolio.ECONOMICS_COLUMNS)


def portfolio_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the business case under 81 combinations of opt-in rates, claim rate and payout."""
    rate_cols = ("casual_opt_in", "member_opt_in", "claim_rate")
    scenarios = portfolio.compute_economics(
        _quoted_trip_volumes(Study(spark, data_dir)), vary=portfolio.STRESS_GRID
    )
    return scenarios.selectExpr(
        *(f"int(round(100 * {column})) AS {column}_pct" for column in rate_cols),
        "int(payout_usd) AS payout_usd",
        "insured_trips",
        "written_premium",
        "claims_cost",
        "net",
        "loss_ratio",
        "combined_ratio",
        "margin",
    )


def factor_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each pricing factor and the premium by hour and weekday, also saving the means as matrices."""
    snapshot = jobs.save_week_factors(
        Study(spark, data_dir).priced_trips, new_scratch_folder(spark, "factors")
    )
    return snapshot.read("factor_decomposition")


def factor_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each of the four factor decomposition means into an hour-by-weekday matrix."""
    return reports.factor_matrices(_hour_weekday_means(spark, data_dir))


def premium_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean premium into an hour-by-weekday matrix."""
    return pivot_by_weekday(_hour_weekday_means(spark, data_dir), "avg_premium")


def daypart_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pricing factors and premiums between the early hours and the rest of the day."""
    return reports.daypart_comparison(_hour_weekday_means(spark, data_dir))


def trip_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trip risk score distribution by rider type and overall."""
    return reports.risk_summary(Study(spark, data_dir).priced_trips)


def premium_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the premium distribution across all priced rides."""
    return reports.premium_summary(Study(spark, data_dir).priced_trips)


def premium_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of premiums across all priced rides."""
    return reports.premium_histogram(Study(spark, data_dir).priced_trips)


def trip_risk_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of trip risk scores for casual riders and members."""
    return reports.density_by_rider(
        Study(spark, data_dir).priced_trips, "trip_risk_score"
    )


def premium_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of premiums for casual riders and members."""
    return reports.density_by_rider(Study(spark, data_dir).priced_trips, "premium_usd")


def rider_mix_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and premiums by rider type and station tier to check for adverse selection."""
    return reports.compute_rider_mix_by_tier(
        *Study(spark, data_dir).together("priced_trips", "tiers")
    )


def crash_proximity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each priced ride by whether a bicycle crash occurred within 250 metres and 30 minutes."""
    rides, bike_crashes = Study(spark, data_dir).together(
        "station_trips", "bike_crashes"
    )
    return labels.with_nearby_crashes(rides, bike_crashes).select(
        "ride_id", "start_station_id", "started_at", "crashes_near", "accident_proximal"
    )


def formula_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the premium ranks rides that had a nearby crash."""
    study = Study(spark, data_dir)
    priced_trips = study.priced_trips
    return reports.formula_validation(
        labels.with_nearby_crashes(
            priced_trips, study.crash_facts.filter("is_bike_crash")
        )
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each month with a model fitted only on earlier months and evaluate it on that month's crashes."""
    study = Study(spark, data_dir)
    return backtest.run_walk_forward_backtest(study.trips, study.crash_facts)


def _hour_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.factor_decomposition(Study(spark, data_dir).priced_trips)


def _quoted_trip_volumes(study: Study) -> DataFrame:
    return portfolio.aggregate_trip_volumes(study.model.quote(study.trips))
