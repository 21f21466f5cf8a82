"""Write a repaired copy of the trips table. The source table and the model fitted on it are unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from pedalcover.config import BoundingBox, ScoringRules
from pedalcover.functions.naming import aliased_exprs
from pedalcover.jobs.layout import Output
from pedalcover.operators.repairs import (
    MATCH_TYPES,
    SIDES,
    deduplicate_trips,
    superseded_filings,
    with_stations_by_id,
    with_resolved_stations,
)
from pedalcover.operators.staging import run_concurrently, stage_table
from pedalcover.operators.stations import build_start_docks
from pedalcover.sources.store import Snapshot


def repair_trips(
    trips: DataFrame,
    output_dir: str,
    bbox: BoundingBox = BoundingBox(),
    rules: ScoringRules = ScoringRules(),
) -> Snapshot:
    """Overwrite `rides` and the `superseded_filings` quarantine, and count trip endpoints by station match type."""
    spark = trips.sparkSession
    deduped_trips, docks = run_concurrently(
        spark,
        lambda: stage_table(deduplicate_trips(trips)),
        lambda: build_start_docks(trips),
    )
    joined_trips = with_stations_by_id(deduped_trips, docks, bbox)
    # Find the few duplicated or unmatched trips in one pass, for both the quarantine and the nearest-station search.
    flagged_trips = stage_table(joined_trips.filter("filing_count > 1 OR has_stray"))
    match_exprs = {
        f"{side}_{match}": f"count_if({side}_match = '{match}')"
        for side in SIDES
        for match in MATCH_TYPES
    }
    metrics = aliased_exprs(
        rides="count(*)",
        superseded_filings="coalesce(sum(filing_count - 1), 0)",
        **match_exprs,
    )
    observation = Observation()
    with Output.REPAIRED_TRIPS.store(spark, output_dir).commit() as pending:
        table_builders = {
            "rides": lambda df: with_resolved_stations(
                joined_trips, docks, bbox, rules, df
            ).observe(observation, *metrics),
            "superseded_filings": lambda df: superseded_filings(trips, df),
        }
        pending.derive(flagged_trips, table_builders)
        pending.figures = observation.get
    return pending
