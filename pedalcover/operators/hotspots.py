"""Bicycle crash hotspot analysis: grid aggregation, clustering and route risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.config import BoundingBox
from pedalcover.functions import geo
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.crashes import with_scoring_flags
from pedalcover.operators.graph import connected_components
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.quantiles import values_at_ranks
from pedalcover.operators.staging import materialize
from pedalcover.operators.tracks import build_legs

CELL_SIZE_M = 250.0
CELL_KEY = ("cell_x", "cell_y")
_MEASURES = ("crash_count", "cyclist_casualties")


def heat_grid(bike_crashes: DataFrame, cell_m: float = CELL_SIZE_M) -> DataFrame:
    """Count crashes and cyclist casualties per non-empty Web Mercator cell, and add the cell's centre."""
    cells = (
        with_scoring_flags(bike_crashes)
        .withColumns(geo.grid_cell("latitude", "longitude", cell_m))
        .groupBy(*CELL_KEY)
        .agg(
            *aliased_exprs(
                crash_count="count(*)", cyclist_casualties="sum(cyclist_casualties)"
            )
        )
    )
    return cells.select(
        *CELL_KEY,
        geo.mercator_to_lat((F.col("cell_y") + 0.5) * cell_m).alias("centre_lat"),
        geo.mercator_to_lng((F.col("cell_x") + 0.5) * cell_m).alias("centre_lng"),
        *_MEASURES,
    )


def find_hotspots(
    grid: DataFrame,
    stations: DataFrame,
    dense_percentile: int = 90,
    cell_m: float = CELL_SIZE_M,
) -> DataFrame:
    """Cluster adjacent dense heat_grid cells. Each cluster is identified by its westernmost cell."""
    grid = materialize(grid)
    rank = f"({int(dense_percentile)} * n + 99) div 100 - 1"
    threshold = values_at_ranks(
        grid.groupBy("crash_count").count(), "crash_count", least=rank
    )
    dense_cells = materialize(grid.filter(F.col("crash_count") >= threshold.scalar()))

    # Checking four of the eight directions finds each adjacent pair exactly once.
    neighbours = dense_cells.selectExpr(
        "struct(cell_x, cell_y) AS node",
        "stack(4, cell_x, cell_y + 1, cell_x + 1, cell_y + 1, cell_x + 1, cell_y, "
        "cell_x + 1, cell_y - 1) AS (cell_x, cell_y)",
    )
    edges = lookup_join(neighbours, dense_cells, CELL_KEY, how="semi")
    components = connected_components(
        edges.selectExpr("node", "struct(cell_x, cell_y) AS neighbour")
    )

    station_cells = stations.withColumns(geo.grid_cell("latitude", "longitude", cell_m))
    station_counts = station_cells.groupBy(*CELL_KEY).agg(
        *aliased_exprs(stations="count(*)")
    )
    cells = dense_cells.join(station_counts, list(CELL_KEY), "left").withColumn(
        "node", F.struct(*CELL_KEY)
    )
    clusters = (
        lookup_join(cells, components, ["node"], ["component"], "left")
        .groupBy(F.coalesce("component", "node").alias("corner"))
        .agg(
            *aliased_exprs(
                cell_count="count(*)",
                crash_count="sum(crash_count)",
                cyclist_casualties="sum(cyclist_casualties)",
                severity="sum(cyclist_casualties) / sum(crash_count)",
                station_count="coalesce(sum(stations), 0)",
            )
        )
    )
    return clusters.select("corner.*", *clusters.columns[1:])


def route_risk(
    tracks: DataFrame,
    grid: DataFrame,
    bbox: BoundingBox = BoundingBox(),
    cell_m: float = CELL_SIZE_M,
) -> DataFrame:
    """Aggregate crashes per tracked ride over the heat_grid cells that contain its GPS fixes."""
    in_bounds = geo.in_box("latitude", "longitude", bbox)
    cell = geo.grid_cell("latitude", "longitude", cell_m)
    visited_cells = tracks.select(
        "ride_id", *(F.when(in_bounds, cell[c]).alias(c) for c in CELL_KEY)
    ).distinct()
    return (
        lookup_join(visited_cells, grid, CELL_KEY, _MEASURES, "left")
        .groupBy("ride_id")
        .agg(
            *aliased_exprs(
                cells_visited="count(cell_x)",
                route_crashes="coalesce(sum(crash_count), 0)",
                route_casualties="coalesce(sum(cyclist_casualties), 0)",
                worst_cell_crashes="coalesce(max(crash_count), 0)",
            )
        )
        .withColumn("crashes_per_cell", F.try_divide("route_crashes", "cells_visited"))
    )


def exposure_map(
    tracks: DataFrame,
    grid: DataFrame,
    max_speed_kmh: float = 60.0,
    bbox: BoundingBox = BoundingBox(),
    cell_m: float = CELL_SIZE_M,
) -> DataFrame:
    """Compute rides, kilometres ridden and crashes per kilometre for each cell with a leg or a heat_grid row.

    Each leg is assigned to its starting cell. Legs above `max_speed_kmh` are GPS jumps and only add to jump_count.
    """
    cell = geo.grid_cell("origin.latitude", "origin.longitude", cell_m)
    length_m = geo.great_circle_m(
        "origin.latitude", "origin.longitude", "fix.latitude", "fix.longitude"
    )
    hours = F.expr(
        "timestampdiff(MICROSECOND, origin.recorded_at, fix.recorded_at) / 3.6e9"
    )
    legs = (
        build_legs(tracks.filter(geo.in_box("latitude", "longitude", bbox)))
        .withColumns({**cell, "km": length_m / 1000})
        .withColumn("is_jump", F.col("km") / hours > max_speed_kmh)
    )
    agg_exprs = {
        "jump_count": "count_if(is_jump)",
        "ride_count": "count(DISTINCT IF(is_jump, NULL, ride_id))",
        "ridden_km": "sum(IF(is_jump, 0, km))",
    }
    exposure = legs.groupBy(*CELL_KEY).agg(*aliased_exprs(**agg_exprs))
    cells = exposure.join(
        grid.select(*CELL_KEY, "crash_count"), list(CELL_KEY), "full"
    ).fillna(0, [*agg_exprs, "crash_count"])
    return cells.withColumn("crashes_per_km", F.try_divide("crash_count", "ridden_km"))
