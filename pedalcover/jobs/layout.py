"""Output folder layout, with one table store per job."""

from __future__ import annotations

from enum import StrEnum, auto

from pyspark.sql import SparkSession

from pedalcover.sources.store import TableStore


class Output(StrEnum):
    """Identifies a job's output store. The folder name is the lowercase member name."""

    TRIPS = auto()
    CRASHES = auto()
    VEHICLES = auto()
    CRASH_HISTORY = auto()
    CLEAN_CRASHES = auto()
    STATIONS = auto()
    TRIP_EXPLORATION = auto()
    CRASH_EXPLORATION = auto()
    STATION_RISK = auto()
    STATION_REPORTS = auto()
    PRICING_MODEL = auto()
    PREMIUMS = auto()
    PORTFOLIO = auto()
    RATE_CARD = auto()
    NEW_PREMIUMS = auto()
    RATE_REVISION = auto()
    STUDY_REPORTS = auto()
    CLAIM_INTAKE = auto()
    REPAIRED_TRIPS = auto()
    RECONCILED_SALES = auto()
    WEEK_FACTORS = auto()

    def store(self, spark: SparkSession, output_dir: str) -> TableStore:
        return TableStore(spark, f"{output_dir}/{self.value}")
