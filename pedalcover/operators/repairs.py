"""Trip log cleaning: deduplicate trips and resolve both endpoints to stations that the model can price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.config import BoundingBox, ScoringRules
from pedalcover.functions import geo
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.bloom import sparse_lookup_join
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import materialize
from pedalcover.operators.station_risk import join_nearby_stations
from pedalcover.operators.stations import merge_docks, station_aliases
from pedalcover.operators.trips import COORDINATES, with_parsed_times
from pedalcover.sources.schemas import TRIP_COLUMNS

# How a trip endpoint was matched to a station, in order of precedence.
MATCH_TYPES = ("id", "alias", "nearest", "none")
SIDES = ("start", "end")

_LOG_COLUMNS = (*TRIP_COLUMNS, "source_file")
_DEDUP_ORDER = list(dict.fromkeys(["source_file", "ended_at", *TRIP_COLUMNS[1:]]))


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return the latest record per ride_id, with parsed timestamps and the number of records in filing_count.

    Rows with a null ride_id are all kept. The latest source_file takes precedence, then the latest ended_at.
    The remaining columns break ties in schema order, with nulls sorting lowest. Records are partially
    aggregated before the shuffle.
    """
    # A surrogate key keeps rows with a null ride_id in separate groups and avoids skew on the null key.
    records = _nullify_invalid_values(trips).withColumn(
        "_unnamed", F.when(F.isnull("ride_id"), F.monotonically_increasing_id())
    )
    grouped = records.groupBy("ride_id", "_unnamed")
    latest = grouped.agg(
        F.max(F.struct(*_DEDUP_ORDER)).alias("filing"),
        *aliased_exprs(filing_count="count(*)"),
    )
    return latest.select("ride_id", "filing.*", "filing_count").select(
        *_LOG_COLUMNS, "filing_count"
    )


def superseded_filings(trips: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the distinct records dropped by `deduplicate_trips`, each with the number of `copies` dropped."""
    latest = deduplicated.filter("filing_count > 1").select(
        "ride_id", F.struct(*_DEDUP_ORDER).alias("standing")
    )
    joined = sparse_lookup_join(
        trips.select(*_LOG_COLUMNS), latest, ["ride_id"], ["standing"]
    )
    records = _nullify_invalid_values(joined.filter("standing IS NOT NULL"), "standing")
    counts = records.groupBy(
        *_LOG_COLUMNS, (F.struct(*_DEDUP_ORDER) == F.col("standing")).alias("stands")
    ).count()
    return counts.select(
        *_LOG_COLUMNS, *aliased_exprs(copies="count - int(stands)")
    ).filter("copies > 0")


def with_stations_by_id(
    trips: DataFrame, docks: DataFrame, bbox: BoundingBox = BoundingBox()
) -> DataFrame:
    """Look up start_station and end_station by ID, and set has_stray on trips that need a nearest-station search."""
    aliases = materialize(
        station_aliases(docks).select("start_station_id", "station_id")
    )
    for side in SIDES:
        id_column = f"{side}_station_id"
        station_column = f"{side}_station"
        trips = lookup_join(
            trips,
            aliases,
            {id_column: "start_station_id"},
            {station_column: "station_id"},
            "left",
        )
    return trips.withColumn(
        "has_stray",
        _unmatched_position("start", bbox).isNotNull()
        | _unmatched_position("end", bbox).isNotNull(),
    )


def with_resolved_stations(
    trips: DataFrame,
    docks: DataFrame,
    bbox: BoundingBox = BoundingBox(),
    rules: ScoringRules = ScoringRules(),
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Add start_station and end_station, with their match types in start_match and end_match.

    `docks` is the output of `build_start_docks`. An endpoint is matched by station ID, then by the ID that its
    dock was merged into. Otherwise, if it is inside the bounding box, it falls back to the nearest station within
    the scoring radius, with ties broken by smallest ID. Only distinct unmatched positions are searched.

    Finding those positions takes an extra pass over the trips. To avoid it, pass `candidates`: rows from
    `with_stations_by_id` that include every row with has_stray set.
    """
    if "has_stray" not in trips.columns:
        trips = with_stations_by_id(trips, docks, bbox)
    unmatched_trips = (trips if candidates is None else candidates).filter("has_stray")
    positions = (
        unmatched_trips.select(
            F.inline(F.array(*(_unmatched_position(side, bbox) for side in SIDES)))
        )
        .dropna()
        .distinct()
    )
    nearest = materialize(
        join_nearby_stations(positions, merge_docks(docks), rules)
        .groupBy("latitude", "longitude")
        .agg(*aliased_exprs(_nearest="min(struct(distance_m, station_id)).station_id"))
        .selectExpr("struct(latitude, longitude) AS _stray", "_nearest")
    )
    for side in SIDES:
        trips = sparse_lookup_join(
            trips.withColumn("_stray", _unmatched_position(side, bbox)),
            nearest,
            ["_stray"],
            ["_nearest"],
        )
        station, (by_id, by_alias, by_position, unmatched) = (
            F.col(f"{side}_station"),
            MATCH_TYPES,
        )
        match_type = F.when(station == F.col(f"{side}_station_id"), by_id).when(
            station.isNotNull(), by_alias
        )
        resolved_columns = {
            f"{side}_match": match_type.when(
                F.isnotnull("_nearest"), by_position
            ).otherwise(unmatched),
            f"{side}_station": F.coalesce(station, "_nearest"),
        }
        trips = trips.withColumns(resolved_columns).drop("_stray", "_nearest")
    return trips.drop("has_stray")


def _unmatched_position(side: str, bbox: BoundingBox) -> Column:
    """Return an endpoint's coordinates if it has no station yet and is inside the bounding box, otherwise null."""
    is_unmatched = F.isnull(f"{side}_station") & geo.in_box(
        f"{side}_lat", f"{side}_lng", bbox
    )
    return F.when(
        is_unmatched,
        F.struct(*aliased_exprs(latitude=f"{side}_lat", longitude=f"{side}_lng")),
    )


def _nullify_invalid_values(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the trip log's timestamps, replacing unparseable values and NaN coordinates with null."""
    parsed = with_parsed_times(
        trips.select(*_LOG_COLUMNS, *extra_columns), "started_at", "ended_at"
    )
    return parsed.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in COORDINATES}
    )
