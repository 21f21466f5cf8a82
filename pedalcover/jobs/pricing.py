"""Fit and save the pricing model, price trips, and aggregate them into a business case."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.config import Assumptions, Tariff
from pedalcover.jobs.layout import Output
from pedalcover.operators import portfolio
from pedalcover.operators.multipliers import RIDER_COLUMNS, temporal_multipliers
from pedalcover.operators.pricing import (
    PRICED,
    PRICED_COLUMNS,
    UNKNOWN_RIDER_TYPE,
    PricingModel,
)
from pedalcover.operators.staging import run_concurrently, write_split
from pedalcover.reports import premiums
from pedalcover.sources.store import Snapshot

PREMIUM_REPORTS = {
    "factor_decomposition": premiums.factor_decomposition,
    "risk_summary": premiums.risk_summary,
    "premium_summary": premiums.premium_summary,
    "premium_histogram": premiums.premium_histogram,
}
WEEK_REPORTS = {
    "factor_matrices": premiums.factor_matrices,
    "daypart_comparison": premiums.daypart_comparison,
}


def fit_model(trips: DataFrame, output_dir: str, tariff: Tariff = Tariff()) -> Snapshot:
    """Fit the model on the saved station risk scores and bicycle crashes, and commit it as a snapshot.

    The model stores its own copy of the station scores, so refreshing them later does not change quoted prices.
    """
    spark = trips.sparkSession
    scores = Output.STATION_RISK.store(spark, output_dir).read("station_risk")
    bike_crashes = Output.CLEAN_CRASHES.store(spark, output_dir).read("bike_crashes")
    with Output.PRICING_MODEL.store(spark, output_dir).commit() as pending:
        stations, temporal = run_concurrently(
            spark,
            lambda: pending.replace("stations", scores),
            lambda: pending.replace("temporal", temporal_multipliers(bike_crashes)),
        )
        model = PricingModel.fit(trips, stations, temporal, tariff)
        pending.replace("riders", model.riders.select(*RIDER_COLUMNS))
        pending.figures = {
            "trips_with_start": model.started_trips,
            "trips_at_stations": model.fitted_trips,
            "raw_low": model.raw_low,
            "raw_high": model.raw_high,
            "tariff": asdict(tariff),
        }
    return pending


def load_model(
    spark: SparkSession, output_dir: str, commit_number: int | None = None
) -> PricingModel:
    """Load the model saved by fit_model at the given commit, or the latest by default."""
    store = Output.PRICING_MODEL.store(spark, output_dir)
    snapshot = store.latest() if commit_number is None else store.as_of(commit_number)
    return PricingModel(
        stations=snapshot.read("stations"),
        temporal=snapshot.read("temporal"),
        riders=snapshot.read("riders"),
        raw_low=snapshot.figures["raw_low"],
        raw_high=snapshot.figures["raw_high"],
        started_trips=snapshot.figures["trips_with_start"],
        fitted_trips=snapshot.figures["trips_at_stations"],
        tariff=Tariff(**snapshot.figures["tariff"]),
    )


def price_trips(
    trips: DataFrame, output_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Run fit_model and return the same trips, priced by the saved model."""
    fit_model(trips, output_dir, tariff)
    return (
        load_model(trips.sparkSession, output_dir).price(trips).select(*PRICED_COLUMNS)
    )


def save_premiums(trips: DataFrame, output_dir: str) -> Snapshot:
    """Price trips with the saved model, and write priced_trips and the derived reports."""
    spark = trips.sparkSession
    priced_trips = (
        load_model(spark, output_dir)
        .price(trips)
        .select(*PRICED_COLUMNS, "premium_cents")
    )
    with Output.PREMIUMS.store(spark, output_dir).commit() as pending:
        pending.derive(pending.replace("priced_trips", priced_trips), PREMIUM_REPORTS)
        pending.derive(pending.read("factor_decomposition"), WEEK_REPORTS)
        pending.figures = pending.read("premium_summary").first().asDict()
    return pending


def save_week_factors(priced_trips: DataFrame, output_dir: str) -> Snapshot:
    """Write only factor_decomposition and factor_matrices, which pivots its four means by hour and weekday."""
    with Output.WEEK_FACTORS.store(
        priced_trips.sparkSession, output_dir
    ).commit() as pending:
        factor_means = pending.replace(
            "factor_decomposition", premiums.factor_decomposition(priced_trips)
        )
        pending.replace("factor_matrices", premiums.factor_matrices(factor_means))
    return pending


def report_portfolio(
    spark: SparkSession,
    output_dir: str,
    months: int,
    assumptions: Assumptions = Assumptions(),
) -> Snapshot:
    """Write the business case for the saved priced trips. `months` is the number of months they cover."""
    priced_trips = Output.PREMIUMS.store(spark, output_dir).read("priced_trips")
    return save_business_case(
        portfolio.aggregate_trip_volumes(priced_trips, months), output_dir, assumptions
    )


def save_business_case(
    volumes: DataFrame,
    output_dir: str,
    assumptions: Assumptions = Assumptions(),
    stress_test: bool = True,
) -> Snapshot:
    """Write the economics and assumptions for the given volumes, and optionally the stress test scenarios."""
    with Output.PORTFOLIO.store(volumes.sparkSession, output_dir).commit() as pending:
        pending.tables.clear()
        volumes = pending.replace("volumes", volumes)
        tables = {"economics": portfolio.compute_economics(volumes, assumptions)}
        if stress_test:
            tables["scenarios"] = portfolio.compute_economics(
                volumes, assumptions, portfolio.STRESS_GRID
            )
        pending.replace_all(tables)
        pending.figures = pending.read("economics").first().asDict()
    return pending


def publish_rate_card(spark: SparkSession, output_dir: str) -> Snapshot:
    """Overwrite rate_card with the saved model's premium for every factor combination an app must quote."""
    rate_card = load_model(spark, output_dir).rate_card()
    with Output.RATE_CARD.store(spark, output_dir).commit() as pending:
        pending.replace("rate_card", rate_card)
        pending.figures = {"rates": pending.stored_rows("rate_card")}
    return pending


def price_new_trips(
    trips: DataFrame, output_dir: str, strict: bool = False
) -> Snapshot:
    """Price trips with the saved model, write priced_trips, and quarantine trips that cannot be priced.

    In strict mode an unknown rider type fails the job, and nothing is published.
    """
    spark = trips.sparkSession
    quotes = (
        load_model(spark, output_dir)
        .quote(trips)
        .select(*trips.columns, "outcome", "trip_risk_raw", "premium_usd")
    )
    with Output.NEW_PREMIUMS.store(spark, output_dir).commit() as pending:
        priced, unpriced = write_split(
            quotes,
            f"outcome = '{PRICED}'",
            f"{pending.folder}/{pending.new_path('quotes')}",
        )
        pending.replace_all({"priced_trips": priced, "quarantine": unpriced})
        unknown_rider_trips = pending.read("quarantine").filter(
            F.col("outcome") == UNKNOWN_RIDER_TYPE
        )
        if strict and (sample_row := unknown_rider_trips.first()):
            raise ValueError(f"unknown rider type: {sample_row['member_casual']!r}")
        pending.figures = {
            name: pending.stored_rows(name) for name in ("priced_trips", "quarantine")
        }
    return pending


def compare_models(trips: DataFrame, output_dir: str) -> Snapshot:
    """Write per-station premium changes between the baseline and latest models to `revision`.

    The baseline comes from the last comparison, so a refit that was never compared is not mistaken for the old rates.
    """
    spark = trips.sparkSession
    current_commit = Output.PRICING_MODEL.store(spark, output_dir).latest().number
    with Output.RATE_REVISION.store(spark, output_dir).commit() as pending:
        last_run = pending.figures or {"model_after": current_commit - 1}
        baseline_commit = (
            last_run["model_before"]
            if last_run["model_after"] == current_commit
            else last_run["model_after"]
        )
        baseline_model = (
            load_model(spark, output_dir, baseline_commit) if baseline_commit else None
        )
        pending.replace(
            "revision",
            premiums.compare_rate_models(
                trips, baseline_model, load_model(spark, output_dir, current_commit)
            ),
        )
        pending.figures = {
            "model_before": baseline_commit,
            "model_after": current_commit,
        }
    return pending
