"""Load landed trip archives and collision exports into tables.

Each load commits its records together with a manifest of source files and two quarantine tables,
rejected_records and damaged_files, both of which include the source paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.config import MODEL_YEAR, FileNames
from pedalcover.jobs.layout import Output
from pedalcover.operators.joins import with_group_aggregates
from pedalcover.operators.staging import run_concurrently, materialize, get_table_size
from pedalcover.sources.landing import FILE_NAME_SQL, CsvLoader, list_files
from pedalcover.sources.schemas import (
    CRASH_FIELDS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    VEHICLE_FIELDS,
    Field,
)
from pedalcover.sources.store import Snapshot

QUARANTINE_TABLES = ("rejected_records", "damaged_files")

# Columns that identify a specific version of a file.
_FILE_VERSION_COLUMNS = ["file_path", "bytes", "modified_ns"]


class UnreadableInputError(Exception):
    """Raised when a feed has input files but none of them is readable."""


@dataclass(frozen=True)
class Feed:
    """An input feed with its output store and FileNames field. The main table is named after the store."""

    output: Output
    fields: Sequence[Field]
    name_field: str
    archives: bool = False
    first_member_only: bool = False

    @property
    def loaded_files(self) -> str:
        """Name of the manifest table that tracks loaded files."""
        return "loaded_archives" if self.archives else "loaded_exports"

    @property
    def is_partial(self) -> bool:
        return self.archives and (
            self.first_member_only or set(self.fields) != set(TRIP_FIELDS)
        )

    def pattern(self, names: FileNames, year: int) -> str:
        return getattr(names, self.name_field).replace("{year}", str(year))


TRIP_FEED = Feed(Output.TRIPS, TRIP_FIELDS, "trip_archives", archives=True)
CRASH_FEED = Feed(Output.CRASHES, CRASH_FIELDS, "crash_exports")
VEHICLE_FEED = Feed(Output.VEHICLES, VEHICLE_FIELDS, "vehicle_exports")
FEEDS = (TRIP_FEED, CRASH_FEED, VEHICLE_FEED)


def ingest_trips(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    year: int = MODEL_YEAR,
    columns: Sequence[str] = TRIP_COLUMNS,
    first_member_only: bool = False,
    names: FileNames = FileNames(),
) -> Snapshot:
    """Overwrite the trips table with the records from all archives for the year.

    Large months are split across several CSV members. All are read unless first_member_only is set.
    """
    unknown_columns = set(columns) - set(TRIP_COLUMNS)
    if unknown_columns or not columns:
        raise ValueError(
            f"choose among the trip columns {TRIP_COLUMNS}, not {sorted(unknown_columns)}"
        )
    fields = [TRIP_FIELDS[TRIP_COLUMNS.index(name)] for name in columns]
    feed = replace(TRIP_FEED, fields=fields, first_member_only=first_member_only)
    return _load(
        feed,
        _list_required_files(spark, landing_dir, feed.pattern(names, year)),
        output_dir,
    )


def ingest_crashes(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    year: int = MODEL_YEAR,
    names: FileNames = FileNames(),
) -> Snapshot:
    """Overwrite the crashes table with the records from all crash exports."""
    return _load(
        CRASH_FEED,
        _list_required_files(spark, landing_dir, CRASH_FEED.pattern(names, year)),
        output_dir,
    )


def ingest_vehicles(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    year: int = MODEL_YEAR,
    names: FileNames = FileNames(),
) -> Snapshot:
    """Overwrite the vehicles table with the records from all vehicle exports."""
    return _load(
        VEHICLE_FEED,
        _list_required_files(spark, landing_dir, VEHICLE_FEED.pattern(names, year)),
        output_dir,
    )


def load_new_trips(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    year: int = MODEL_YEAR,
    names: FileNames = FileNames(),
) -> Snapshot:
    """Incrementally load archives not yet listed in loaded_archives into the trips table.

    Records and manifest are committed atomically, so an interrupted run is safe to retry.
    Corrupt archives are never listed and are retried on the next run. Appending to a partial load
    (a column subset or first members only) is rejected, since the skipped data would never be loaded.
    """
    files = list_files(spark, landing_dir, TRIP_FEED.pattern(names, year))
    store = Output.TRIPS.store(spark, output_dir)
    if store.exists():
        snapshot = store.latest()
        if snapshot.figures.get("partial"):
            raise ValueError(
                f"{snapshot.folder} holds only part of its archives; load them whole first"
            )
        files = files.join(snapshot.read(TRIP_FEED.loaded_files), "file_path", "anti")
    return _load(TRIP_FEED, files, output_dir, append=True)


def synchronise(
    feed: Feed, files: DataFrame, output_dir: str, required: bool = True
) -> Snapshot:
    """Sync a feed's table to match `files`, a listing from list_files.

    Load incrementally if files were only added since the last load. Reload in full if any was modified or deleted.
    """
    files, store = materialize(files), feed.output.store(files.sparkSession, output_dir)
    snapshot = store.latest() if store.exists() else None
    if (
        snapshot
        and snapshot.figures.get("partial") is False
        and snapshot.figures[feed.loaded_files]
    ):
        loaded_files = snapshot.read(feed.loaded_files)
        if loaded_files.join(files, _FILE_VERSION_COLUMNS, "anti").isEmpty():
            return _load(
                feed,
                files.join(loaded_files, "file_path", "anti"),
                output_dir,
                append=True,
            )
    return _load(feed, files, output_dir, required=required)


def build_archive_manifest(
    spark: SparkSession,
    landing_dir: str,
    year: int = MODEL_YEAR,
    names: FileNames = FileNames(),
) -> DataFrame:
    """Build a manifest with row counts for all archives of the year, without ingesting them."""
    loader = CsvLoader(
        list_files(spark, landing_dir, TRIP_FEED.pattern(names, year)),
        [],
        archives=True,
    )
    manifest = loader.manifest().withColumnRenamed("accepted_rows", "trip_rows")
    return with_group_aggregates(
        manifest, total_rows="sum(trip_rows)", archive_count="count(*)"
    )


def summarize_loaded_archives(snapshot: Snapshot) -> DataFrame:
    """Count the rows and distinct rides in the trips table for each loaded archive."""
    trip_counts = (
        snapshot.read("trips")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("trip_rows"),
            F.count_distinct("ride_id").alias("distinct_rides"),
        )
    )
    archives = snapshot.read("loaded_archives").select("file_path", "loaded_in_run")
    return archives.join(trip_counts, "file_path", "left").fillna(
        0, ["trip_rows", "distinct_rides"]
    )


def read_loaded_trips(snapshot: Snapshot) -> DataFrame:
    """Read the loaded trips and add the archive file name as source_file."""
    return snapshot.read("trips").withColumn("source_file", F.expr(FILE_NAME_SQL))


def count_loaded_months(snapshot: Snapshot) -> int:
    """Count loaded months by distinct archive file name, since a month can arrive in several deliveries."""
    return (
        snapshot.read("loaded_archives")
        .agg(F.count_distinct(F.expr(FILE_NAME_SQL)))
        .first()[0]
    )


def quarantine_counts(
    spark: SparkSession, output_dir: str
) -> dict[str, dict[str, int]]:
    """Return the number of rejected records and corrupt files for each feed."""
    metrics = {
        feed.output.value: feed.output.store(spark, output_dir).latest().figures
        for feed in FEEDS
    }
    return {
        feed_name: {name: counts[name] for name in QUARANTINE_TABLES}
        for feed_name, counts in metrics.items()
    }


def _list_required_files(
    spark: SparkSession, landing_dir: str, pattern: str
) -> DataFrame:
    """List matching files and raise if there are none, to avoid overwriting a table with an empty load."""
    files = list_files(spark, landing_dir, pattern)
    if not get_table_size(files).rows:
        raise FileNotFoundError(f"no file named like {pattern} in {landing_dir}")
    return files


def _load(
    feed: Feed,
    files: DataFrame,
    output_dir: str,
    append: bool = False,
    required: bool = True,
) -> Snapshot:
    """Overwrite or append to a feed's tables. If `required`, an overwrite needs at least one readable file."""
    spark = files.sparkSession
    table_name = feed.output.value
    with feed.output.store(spark, output_dir).commit() as pending:
        table_dir = f"{pending.folder}/{pending.new_path(table_name)}"
        loader = CsvLoader(
            files, feed.fields, feed.archives, table_dir, feed.first_member_only
        )
        lineage_columns = (
            ["file_path", "member_name"] if feed.archives else ["file_path"]
        )
        readable_files = (
            loader.manifest()
            .filter("readable")
            .drop("readable")
            .join(loader.files.select(_FILE_VERSION_COLUMNS), "file_path")
        )
        write = pending.append if append else pending.replace
        run_concurrently(
            spark,
            partial(
                write,
                table_name,
                loader.records.select(
                    *(field.name for field in feed.fields), *lineage_columns
                ),
            ),
            partial(
                write,
                feed.loaded_files,
                readable_files.withColumn("loaded_in_run", F.lit(pending.number)),
            ),
            partial(write, "rejected_records", loader.rejected_records()),
            partial(pending.replace, "damaged_files", loader.damaged_files()),
        )
        if required and not append and not pending.stored_rows(feed.loaded_files):
            raise UnreadableInputError(
                f"no file for {table_name} is readable: {pending.read('damaged_files').take(3)}"
            )
        pending.figures = {
            name: pending.stored_rows(name) for name in sorted(pending.tables)
        } | {"partial": feed.is_partial}
    return pending
