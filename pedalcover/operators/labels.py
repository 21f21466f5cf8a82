"""Labels for rides that were near a bicycle crash when it happened.

The label does not mean the rider had an accident. It is a proxy for exposure until real claims accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import GROUND, Proximity
from pedalcover.functions import geo, times
from pedalcover.functions.naming import aliased_exprs
from pedalcover.functions.numbers import all_finite
from pedalcover.operators.bloom import (
    BloomFilter,
    bloom_filter_capacity,
    sparse_lookup_join,
)
from pedalcover.operators.joins import get_broadcast_limit
from pedalcover.operators.proximity import SpaceTimeGrid, TimeWindow, radius_join
from pedalcover.operators.staging import materialize
from pedalcover.operators.trips import with_parsed_times

_JOURNEY_COLUMNS = (
    "started_at",
    "start_lat",
    "start_lng",
    "ended_at",
    "end_lat",
    "end_lng",
)
_START = ("start_lat", "start_lng", "started_at")
_END = ("end_lat", "end_lng", "ended_at")
_SITE_COLUMNS = ("latitude", "longitude", "crash_dt")

# Cell sizes as multiples of the search range. On average a site is replicated to 27, 8, 3.4 or 2 cells.
_FILTER_CELL_SCALES = (1, 2, 4, 8)
_LIST_CELL_SCALES = _FILTER_CELL_SCALES[1:]
# Size of a site stored in a single-element array, including the overhead of its cell's row.
_LISTED_SITE_BYTES = 88


def explode_endpoints(trips: DataFrame, *keep_columns: str) -> DataFrame:
    """Unpivot trips into start and end rows (is_start, passed_at, latitude, longitude), dropping null times."""
    stack_expr = (
        "stack(2, true, started_at, start_lat, start_lng, false, ended_at, end_lat, end_lng) "
        "AS (is_start, passed_at, latitude, longitude)"
    )
    parsed = with_parsed_times(trips, "started_at", "ended_at")
    return parsed.selectExpr(*keep_columns, stack_expr).filter("passed_at IS NOT NULL")


def join_endpoints_to_crashes(
    endpoints: DataFrame,
    crashes: DataFrame,
    crash_columns: Sequence[str],
    proximity: Proximity = Proximity(),
) -> DataFrame:
    """Join endpoints to the crashes near them in space and time, adding crash_dt."""
    window = TimeWindow("passed_at", "crash_dt", proximity.window_s)
    return radius_join(
        endpoints,
        crashes,
        ["crash_dt", *crash_columns],
        proximity.radius_m,
        GROUND,
        window,
    )


def with_nearby_crashes(
    trips: DataFrame,
    bike_crashes: DataFrame,
    proximity: Proximity = Proximity(),
    only_if: str = "true",
) -> DataFrame:
    """Add crashes_near, the count of distinct crashes near either endpoint, and the accident_proximal label.

    `only_if` is an additional SQL predicate on crash_dt and the ride's timestamps.
    Crashes with the same location and minute form one site. If the per-cell site arrays fit the broadcast limit,
    they are counted map-side. Coarser cells replicate sites less, so the finest grid that fits is used.
    Otherwise a Bloom filter prefilters the trips, using the finest grid within its capacity.
    """
    trips = with_parsed_times(trips, "started_at", "ended_at")
    valid_crashes = bike_crashes.filter(
        all_finite("latitude", "longitude") & F.isnotnull("crash_dt")
    )
    sites = materialize(
        valid_crashes.groupBy(*_SITE_COLUMNS).agg(*aliased_exprs(crashes="count(*)"))
    )
    grids = {
        scale: SpaceTimeGrid(proximity.radius_m, proximity.window_s, scale)
        for scale in _FILTER_CELL_SCALES
    }
    cell_totals = sites.agg(
        *(F.sum(grid.cells_reached(*_SITE_COLUMNS)) for grid in grids.values())
    ).first()
    entry_counts = {
        scale: count or 0 for scale, count in zip(grids, cell_totals, strict=True)
    }

    def find_finest_scale(scales: Sequence[int], max_entries: int) -> int | None:
        return next(
            (scale for scale in scales if entry_counts[scale] <= max_entries), None
        )

    if scale := find_finest_scale(
        _LIST_CELL_SCALES, get_broadcast_limit(trips) // _LISTED_SITE_BYTES
    ):
        trips_with_counts = _count_nearby_map_side(
            trips, sites, grids[scale], proximity, only_if
        )
    else:
        scale = find_finest_scale(
            _FILTER_CELL_SCALES, bloom_filter_capacity(trips)
        ) or max(_FILTER_CELL_SCALES)
        trips_with_counts = _count_nearby_with_shuffle(
            trips, sites, grids[scale], entry_counts[scale], proximity, only_if
        )
    return trips_with_counts.withColumn(
        "accident_proximal", F.expr("int(crashes_near > 0)")
    )


def _count_nearby_map_side(
    trips: DataFrame,
    sites: DataFrame,
    grid: SpaceTimeGrid,
    proximity: Proximity,
    only_if: str,
) -> DataFrame:
    """Count crashes using broadcast per-cell site arrays. Trips are read once and never staged or shuffled."""
    agg_exprs = aliased_exprs(
        sites="collect_set(struct(latitude, longitude, crash_dt, crashes))"
    )
    sites_by_cell = (
        grid.in_reached_cells(sites, *_SITE_COLUMNS).groupBy("cell").agg(*agg_exprs)
    )
    for column, endpoint in (("_at_start", _START), ("_at_end", _END)):
        lookup = F.broadcast(sites_by_cell.toDF("_cell", column))
        trips = (
            trips.withColumn("_cell", grid.cell(*endpoint))
            .join(lookup, "_cell", "left")
            .drop("_cell")
        )

    def build_count_sql(column: str, condition: str) -> str:
        site_counts = f"zip_with({column}, {column}.crash_dt, (site, crash_dt) -> IF({condition}, site.crashes, 0))"
        return f"coalesce(aggregate({site_counts}, 0L, (so_far, crashes) -> so_far + crashes), 0)"

    near_start, near_end = (
        _proximity_condition_sql(endpoint, "site.latitude", "site.longitude", proximity)
        for endpoint in (_START, _END)
    )
    start_count = build_count_sql("_at_start", f"{near_start} AND ({only_if})")
    end_only_count = build_count_sql(
        "_at_end",
        f"{near_end} AND NOT (_at_start IS NOT NULL AND {near_start}) AND ({only_if})",
    )
    return trips.withColumn(
        "crashes_near", F.expr(f"{start_count} + {end_only_count}")
    ).drop("_at_start", "_at_end")


def _count_nearby_with_shuffle(
    trips: DataFrame,
    sites: DataFrame,
    grid: SpaceTimeGrid,
    cell_count: int,
    proximity: Proximity,
    only_if: str,
) -> DataFrame:
    """Count crashes by shuffling the endpoints of Bloom filter candidates, and full rows only for matched trips."""
    bloom_filter = BloomFilter.of(
        grid.in_reached_cells(sites, *_SITE_COLUMNS), F.col("cell"), cell_count
    )
    trip_cells = trips.select(
        *_JOURNEY_COLUMNS,
        grid.cell(*_START).alias("start_cell"),
        grid.cell(*_END).alias("end_cell"),
    )
    trip_cells = bloom_filter.mark(
        bloom_filter.mark(trip_cells, F.col("start_cell"), "at_start"),
        F.col("end_cell"),
        "at_end",
    )
    candidates = trip_cells.filter(
        "at_start AND start_cell IS NOT NULL OR at_end AND end_cell IS NOT NULL"
    )
    journeys = materialize(candidates.select(*_JOURNEY_COLUMNS).distinct())

    # Count a crash near both endpoints at the start only, so the sum does not double-count it.
    near_start = all_finite("start_lat", "start_lng") & F.expr(
        _proximity_condition_sql(_START, "site_lat", "site_lng", proximity)
    )
    crash_counts = (
        join_endpoints_to_crashes(
            explode_endpoints(journeys, *_JOURNEY_COLUMNS),
            sites,
            ["crashes"],
            proximity,
        )
        .filter(F.col("is_start") | ~near_start.eqNullSafe(True))
        .filter(only_if)
        .groupBy(*_JOURNEY_COLUMNS)
        .agg(*aliased_exprs(crashes_near="sum(crashes)"))
    )
    return sparse_lookup_join(
        trips, crash_counts, _JOURNEY_COLUMNS, ["crashes_near"]
    ).fillna(0, ["crashes_near"])


def _proximity_condition_sql(
    endpoint: tuple[str, str, str], site_lat: str, site_lng: str, proximity: Proximity
) -> str:
    lat, lng, timestamp = endpoint
    in_window = times.within_seconds_sql(timestamp, "crash_dt", proximity.window_s)
    return f"{in_window} AND {geo.great_circle_sql(lat, lng, site_lat, site_lng)} <= {float(proximity.radius_m)}D"
