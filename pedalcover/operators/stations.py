"""Derive the station network from the trip log, as there is no source table of stations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.graph import connected_components
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.quantiles import exact_quantiles, median
from pedalcover.operators.staging import materialize, measure, get_table_size, with_size
from pedalcover.operators.trips import has_start

_DOCK_KEY = ["start_station_id"]
_NAME_ORDER = "isnull(start_station_name), start_station_name"

# Encode the first eight bytes of ride_id as an order-preserving bigint. Spark can use hash aggregation
# for min() on a number, but falls back to sort aggregation for a string.
_RIDE_KEY = "bigint(conv(hex(rpad(binary(ride_id), 8)), 16, -10)) ^ shiftleft(1L, 63)"


def aggregate_dock_variants(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the trip count and minimum ride_key per start station ID, name, position and `by` group."""
    grouped = trips.filter(has_start()).groupBy(
        *by, *_DOCK_KEY, "start_station_name", "start_lat", "start_lng"
    )
    return grouped.agg(*aliased_exprs(trips="count(*)", ride_key=f"min({_RIDE_KEY})"))


def build_start_docks(
    trips: DataFrame, dock_variants: DataFrame | None = None
) -> DataFrame:
    """Return one row per start_station_id with its median position, name, trip_count and name_variants.

    The name comes from the dock's smallest ride_id, so it does not depend on row order. The ride ID prefix
    is almost always sufficient; trips are rescanned only for docks where two names tie on that prefix.
    Pass `dock_variants` to reuse a precomputed result of aggregate_dock_variants for these trips.
    """
    first_name_expr = (
        f"min(struct(isnull(ride_key), ride_key, {_NAME_ORDER})).start_station_name"
    )
    last_tied_name_expr = (
        f"max(struct(isnotnull(ride_key), ~ride_key, {_NAME_ORDER})).start_station_name"
    )
    docks = exact_quantiles(
        aggregate_dock_variants(trips) if dock_variants is None else dock_variants,
        _DOCK_KEY,
        {"latitude": median("start_lat"), "longitude": median("start_lng")},
        weight="trips",
        name=first_name_expr,
        trip_count="sum(trips)",
        name_variants="count(DISTINCT start_station_name)",
        tied_key=f"IF({first_name_expr} <=> {last_tied_name_expr}, NULL, min(ride_key))",
    )
    docks, metrics = measure(docks, ties="count(tied_key)")
    if not metrics["ties"]:
        return with_size(docks.drop("tied_key"), get_table_size(docks))
    keyed_trips = trips.filter(has_start()).withColumn("tied_key", F.expr(_RIDE_KEY))
    tied_trips = lookup_join(
        keyed_trips,
        docks.filter("tied_key IS NOT NULL"),
        [*_DOCK_KEY, "tied_key"],
        how="semi",
    )
    resolved_names = tied_trips.groupBy(*_DOCK_KEY).agg(
        *aliased_exprs(
            settled=f"min(struct(ride_id, {_NAME_ORDER})).start_station_name"
        )
    )
    resolved_docks = lookup_join(docks, resolved_names, _DOCK_KEY, ["settled"], "left")
    resolved_docks = resolved_docks.withColumn(
        "name", F.expr("IF(tied_key IS NULL, name, settled)")
    )
    return materialize(resolved_docks.drop("tied_key", "settled"))


def build_stations(trips: DataFrame) -> DataFrame:
    """Build the stations table from a trip log."""
    return merge_docks(build_start_docks(trips))


def merge_docks(docks: DataFrame) -> DataFrame:
    """Deduplicate docks by station name, using the smallest ID and the median position.

    Operators renumber docks, so a name can have several IDs. Null names form a single group.
    """
    median_coords = {"latitude": median("latitude"), "longitude": median("longitude")}
    stations = exact_quantiles(
        docks, ["name"], median_coords, station_id="min(start_station_id)"
    )
    return stations.select("name", "station_id", "latitude", "longitude")


def station_aliases(docks: DataFrame) -> DataFrame:
    """Map each dock from build_start_docks to its name's canonical station_id, flagging aliases as is_dropped."""
    mapped_docks = with_group_aggregates(
        docks, ["name"], station_id="min(start_station_id)"
    )
    return mapped_docks.selectExpr(
        "start_station_id",
        "name",
        "latitude",
        "longitude",
        "station_id",
        "station_id != start_station_id AS is_dropped",
        "trip_count",
        "name_variants",
    )


def filter_priceable_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep trips eligible for pricing: those with start coordinates and a canonical start station ID."""
    trips_with_start = trips.filter(has_start())
    return lookup_join(
        trips_with_start, stations, {"start_station_id": "station_id"}, how="semi"
    )


def group_linked_station_ids(trips: DataFrame) -> DataFrame:
    """Group start and end station IDs into connected components linked by shared names."""
    unpivot_expr = (
        "stack(2, start_station_id, start_station_name, end_station_id, end_station_name) "
        "AS (station_id, name)"
    )
    id_name_pairs = materialize(
        trips.selectExpr(unpivot_expr).filter("station_id IS NOT NULL").distinct()
    )
    min_ids = (
        id_name_pairs.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(*aliased_exprs(first_id="min(station_id)"))
    )
    # Linking each ID to its name's smallest ID yields the same components as linking all pairs.
    edges = lookup_join(id_name_pairs, min_ids, ["name"], ["first_id"], "left")
    components = connected_components(
        edges.selectExpr("station_id AS node", "first_id AS neighbour")
    )

    name_counts = edges.groupBy("station_id").agg(
        *aliased_exprs(names="count_if(station_id = first_id)")
    )
    station_groups = lookup_join(
        name_counts, components, {"station_id": "node"}, ["component"], "left"
    ).selectExpr("station_id", "coalesce(component, station_id) AS group_id", "names")
    size_exprs = {"id_count": "count(*)", "name_count": "sum(names)"}
    return with_group_aggregates(station_groups, ["group_id"], **size_exprs).drop(
        "names"
    )
