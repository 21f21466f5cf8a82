"""Publish the study's station, crash and premium reports from upstream job outputs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pedalcover.jobs.ingest import quarantine_counts
from pedalcover.jobs.layout import Output
from pedalcover.operators.hotspots import heat_grid
from pedalcover.operators.ranking import with_running_totals
from pedalcover.operators.staging import run_concurrently
from pedalcover.operators.stations import filter_priceable_trips
from pedalcover.reports import premiums
from pedalcover.reports.trips import duration_density
from pedalcover.sources.store import Snapshot

# Published report name -> (source store, source table, sort keys).
SORTED_REPORTS = {
    "top_risk_stations": (Output.STATION_REPORTS, "top_risk_stations", ["rank_no"]),
    "destination_lift": (Output.STATION_REPORTS, "destination_lift", []),
    "station_risk_summary": (Output.STATION_REPORTS, "score_summary", ["score"]),
    "station_risk_histogram": (Output.STATION_REPORTS, "score_histogram", ["bin_no"]),
    "station_risk_tiers": (Output.STATION_REPORTS, "risk_map", ["station_id"]),
    "crashes_by_hour": (Output.CRASH_EXPLORATION, "by_hour", ["hour_of_day"]),
    "crashes_by_weekday": (Output.CRASH_EXPLORATION, "by_weekday", ["day_of_week"]),
    "factor_decomposition": (
        Output.PREMIUMS,
        "factor_decomposition",
        ["hour_of_day", "day_of_week"],
    ),
}


def publish(spark: SparkSession, output_dir: str) -> Snapshot:
    """Overwrite the sorted reports and chart data tables, and record quarantine counts in the snapshot metrics."""

    def read_table(output: Output, table_name: str) -> DataFrame:
        return output.store(spark, output_dir).read(table_name)

    def read_sorted(output: Output, table_name: str, sort_keys: list[str]) -> DataFrame:
        return (
            read_table(output, table_name).orderBy(*sort_keys)
            if sort_keys
            else read_table(output, table_name)
        )

    priced_trips = read_table(Output.PREMIUMS, "priced_trips")
    station_trips = filter_priceable_trips(
        read_table(Output.TRIPS, "trips"), read_table(Output.STATIONS, "stations")
    )
    report_builders = {
        **{
            name: partial(read_sorted, *source)
            for name, source in SORTED_REPORTS.items()
        },
        "crash_heat_grid": partial(
            heat_grid, read_table(Output.CLEAN_CRASHES, "bike_crashes")
        ),
        "premium_histogram": partial(
            read_sorted, Output.PREMIUMS, "premium_histogram", ["bin_no"]
        ),
        "duration_density": partial(
            duration_density,
            read_table(Output.TRIP_EXPLORATION, "clean_trips"),
            station_trips,
        ),
        "trip_risk_density": partial(
            premiums.density_by_rider, priced_trips, "trip_risk_score"
        ),
        "premium_density": partial(
            premiums.density_by_rider, priced_trips, "premium_usd"
        ),
    }
    with Output.STUDY_REPORTS.store(spark, output_dir).commit() as pending:

        def write_report(name: str) -> None:
            pending.replace(name, report_builders[name]())

        run_concurrently(
            spark, *(partial(write_report, name) for name in report_builders)
        )
        pending.figures = {"quarantined": quarantine_counts(spark, output_dir)}
    return pending


def unpivot_reports(snapshot: Snapshot) -> DataFrame:
    """Unpivot the sorted reports into one long-format table of report, row_no, row_key, measure and value."""
    unpivoted = (
        _unpivot_report(name, snapshot.read(name), sort_keys)
        for name, (*_, sort_keys) in SORTED_REPORTS.items()
    )
    return reduce(DataFrame.union, unpivoted)


def _unpivot_report(name: str, report: DataFrame, sort_keys: list[str]) -> DataFrame:
    if "station_id" in sort_keys:
        numbered = with_running_totals(report, list(map(F.col, sort_keys)), row_no="1")
    else:
        # These reports have a fixed number of rows, so an unpartitioned window is safe.
        numbered = report.withColumn(
            "row_no",
            F.row_number().over(Window.orderBy(*sort_keys, F.lit(0))).cast("long"),
        )
    row_key = F.concat_ws(
        "|",
        *(F.coalesce(F.col(key).cast("string"), F.lit("null")) for key in sort_keys),
    )
    measures = [
        f.name
        for f in report.schema
        if isinstance(f.dataType, NumericType) and f.name not in sort_keys
    ]
    structs = [
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures
    ]
    return numbered.select(
        F.lit(name).alias("report"),
        "row_no",
        row_key.alias("row_key"),
        F.inline(F.array(*structs)),
    )
