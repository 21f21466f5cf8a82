"""Compute and refresh station risk scores from the saved stations and crashes."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from pedalcover.config import BoundingBox, CrashScope, ScoringRules
from pedalcover.jobs.layout import Output
from pedalcover.operators import station_risk as risk
from pedalcover.operators.crashes import bike_ids_in_scope, clean_crashes
from pedalcover.operators.quantiles import Quantile, exact_quantiles
from pedalcover.operators.staging import run_concurrently, materialize
from pedalcover.operators.trips import route_counts
from pedalcover.reports import stations as station_reports
from pedalcover.sources.store import PendingSnapshot, Snapshot

STATION_REPORTS = {
    "score_summary": station_reports.score_summary,
    "destination_lift": station_reports.destination_lift,
    "top_risk_stations": station_reports.top_risk_stations,
    "score_histogram": station_reports.score_histogram,
    "risk_concentration": station_reports.risk_concentration,
    "risk_map": lambda scores: station_reports.risk_map(
        risk.with_quartile_tiers(scores)
    ),
}

_THRESHOLDS = {
    "local_p25": Quantile("local_risk_score", 0.25),
    "local_p75": Quantile("local_risk_score", 0.75),
    "blended_p25": Quantile("risk_score", 0.25),
    "blended_p75": Quantile("risk_score", 0.75),
}


def score_stations(
    trips: DataFrame, output_dir: str, rules: ScoringRules = ScoringRules()
) -> Snapshot:
    """Overwrite station_risk and record the quartile thresholds before and after blending.

    Route counts are saved in the same store, so a refresh does not need to rescan the trips.
    """
    spark = trips.sparkSession
    stations = Output.STATIONS.store(spark, output_dir).read("stations")
    crash_snapshot = Output.CLEAN_CRASHES.store(spark, output_dir).latest()
    with Output.STATION_RISK.store(spark, output_dir).commit() as pending:
        local_scores, routes = run_concurrently(
            spark,
            lambda: materialize(
                risk.local_risk(stations, crash_snapshot.read("clean_crashes"), rules)
            ),
            lambda: pending.replace("routes", route_counts(trips)),
        )
        pending.tables.pop("changes", None)
        pending.figures = {
            "rules": asdict(rules),
            "scope": crash_snapshot.figures["scope"],
        }
        _save_scores(pending, risk.with_destination_risk(local_scores, routes, rules))
    return pending


def refresh_station_risk(
    crashes: DataFrame, vehicles: DataFrame, output_dir: str
) -> Snapshot:
    """Rescore the saved stations against updated crashes, using the original scoring rules.

    A single relocated crash can shift the scaling bounds and change every score, so all stations
    are rescored. The `changes` table compares each station before and after.
    """
    store = Output.STATION_RISK.store(crashes.sparkSession, output_dir)
    snapshot = store.latest()
    old_scores = snapshot.read("station_risk")
    rules = ScoringRules(**snapshot.figures["rules"])
    scope = CrashScope(
        snapshot.figures["scope"]["year"],
        BoundingBox(**snapshot.figures["scope"]["box"]),
    )
    stations = old_scores.select("station_id", "name", "latitude", "longitude")
    cleaned = clean_crashes(crashes, bike_ids_in_scope(crashes, vehicles, scope), scope)
    with store.commit() as pending:
        new_scores = _save_scores(
            pending,
            risk.score_stations(stations, cleaned, snapshot.read("routes"), rules),
        )
        pending.replace(
            "changes", station_reports.compare_station_risk(old_scores, new_scores)
        )
    return pending


def report_stations(spark: SparkSession, output_dir: str) -> Snapshot:
    """Write the reports derived from the saved station_risk table."""
    scores = Output.STATION_RISK.store(spark, output_dir).read("station_risk")
    with Output.STATION_REPORTS.store(spark, output_dir).commit() as pending:
        pending.derive(scores, STATION_REPORTS)
    return pending


def _save_scores(pending: PendingSnapshot, scores: DataFrame) -> DataFrame:
    saved_scores = pending.replace(
        "station_risk", scores.select(*risk.STATION_RISK_COLUMNS)
    )
    pending.figures["thresholds"] = (
        exact_quantiles(saved_scores, [], _THRESHOLDS).first().asDict()
    )
    return saved_scores
