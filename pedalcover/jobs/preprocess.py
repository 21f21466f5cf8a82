"""Build the scoring inputs, cleaned crashes and stations, from the raw tables."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from pedalcover.config import CrashScope
from pedalcover.jobs.layout import Output
from pedalcover.operators import stations
from pedalcover.operators.crashes import bike_ids_in_scope, clean_crashes
from pedalcover.operators.staging import run_concurrently
from pedalcover.sources.schemas import CRASH_COLUMNS
from pedalcover.sources.store import Snapshot


def preprocess(
    trips: DataFrame,
    crashes: DataFrame,
    vehicles: DataFrame,
    output_dir: str,
    scope: CrashScope = CrashScope(),
) -> list[Snapshot]:
    """Run preprocess_crashes and build_stations concurrently, since their inputs are independent."""
    return run_concurrently(
        trips.sparkSession,
        lambda: preprocess_crashes(crashes, vehicles, output_dir, scope),
        lambda: build_stations(trips, output_dir),
    )


def preprocess_crashes(
    crashes: DataFrame,
    vehicles: DataFrame,
    output_dir: str,
    scope: CrashScope = CrashScope(),
) -> Snapshot:
    """Overwrite clean_crashes (geocoded crashes in scope) and its subset bike_crashes."""
    cleaned = clean_crashes(
        crashes.select(*CRASH_COLUMNS),
        bike_ids_in_scope(crashes, vehicles, scope),
        scope,
    )
    with Output.CLEAN_CRASHES.store(
        crashes.sparkSession, output_dir
    ).commit() as pending:
        pending.replace(
            "bike_crashes",
            pending.replace("clean_crashes", cleaned).filter("is_bike_crash"),
        )
        pending.figures = {
            "rows_read": crashes.count(),
            "rows_clean": pending.stored_rows("clean_crashes"),
            "rows_bicycle": pending.stored_rows("bike_crashes"),
            "scope": asdict(scope),
        }
    return pending


def build_stations(
    trips: DataFrame, output_dir: str, required: bool = True
) -> Snapshot:
    """Overwrite the stations table. If `required` and there are no trips, raise and leave the table unchanged."""
    if required and trips.isEmpty():
        raise ValueError("there are no trips to derive stations from")
    with Output.STATIONS.store(trips.sparkSession, output_dir).commit() as pending:
        pending.replace("stations", stations.build_stations(trips))
        pending.figures = {"stations": pending.stored_rows("stations")}
    return pending
