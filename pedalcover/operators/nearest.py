"""Exact nearest-neighbour distances from query locations (places) to points with the same key."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.functions import geo
from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.joins import lookup_join, with_group_aggregates
from pedalcover.operators.staging import measure, get_table_size, stage_table

# Maximum comparisons per input row for which brute force is cheap enough.
PAIRS_PER_ROW = 32

# Search cell sizes in degrees, from 2^2 (a region) down to 2^-24 (under a centimetre).
_CELL_DEGREES = tuple(2.0**power for power in range(2, -25, -2))
_METRES_PER_DEGREE = math.radians(geo.EARTH_RADIUS_M)
_ROUNDING_TOLERANCE_M = 1e-6
_PLACE_COLUMNS = ("place_lat", "place_lng")
_POINT_COLUMNS = ("latitude", "longitude")


def nearest_distances(places: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Compute nearest_m for each distinct key, place_lat and place_lng, omitting keys without points.

    Points have latitude and longitude, and all coordinates must be finite. Nearly every key has only a few
    places and is searched by brute force. Keys with many places use a coarse-to-fine grid search
    instead, which avoids the Cartesian product of their places and points.
    """
    places_with_counts = with_group_aggregates(
        places.select(key, *_PLACE_COLUMNS).distinct(), [key], _places="count(*)"
    )
    places_with_counts, stats = measure(
        places_with_counts, most="coalesce(max(_places), 0)"
    )
    points = points.select(key, *_POINT_COLUMNS)
    if stats["most"] <= PAIRS_PER_ROW:
        pairs = lookup_join(points, places_with_counts, [key], _PLACE_COLUMNS)
    else:
        is_small_group = F.col("_places") <= PAIRS_PER_ROW
        pairs = lookup_join(
            points, places_with_counts.filter(is_small_group), [key], _PLACE_COLUMNS
        ).unionByName(
            _find_candidate_pairs(
                places_with_counts.filter(~is_small_group).drop("_places"), points, key
            )
        )
    distance = geo.great_circle_m(*_PLACE_COLUMNS, *_POINT_COLUMNS)
    return pairs.groupBy(key, *_PLACE_COLUMNS).agg(F.min(distance).alias("nearest_m"))


def _find_candidate_pairs(places: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Return candidate (place, point) pairs guaranteed to include each place's nearest point.

    Each place has a set of candidate cells. Each iteration splits them into 16 subcells and prunes those
    whose lower distance bound exceeds another's upper bound, until few enough pairs remain.
    """
    keys = places.select(key).distinct()
    points = stage_table(lookup_join(points, keys, [key], how="semi").distinct())
    cell_size = math.inf
    candidates = places.withColumn("_cell", _grid_cell(cell_size, *_PLACE_COLUMNS))
    for subcell_size in _CELL_DEGREES:
        subcell_columns = ["_part", "_points", "_lat", "_lng", "_radius"]
        expanded = lookup_join(
            candidates,
            _build_subcells(points, key, cell_size, subcell_size),
            [key, "_cell"],
            subcell_columns,
        )
        expanded = stage_table(
            expanded.withColumn(
                "_distance", geo.great_circle_m(*_PLACE_COLUMNS, "_lat", "_lng")
            )
        )
        candidates, stats = measure(
            with_group_aggregates(
                expanded, [key, *_PLACE_COLUMNS], _bound="min(_distance + _radius)"
            )
            .filter(f"_distance - _radius <= _bound + {_ROUNDING_TOLERANCE_M}D")
            .selectExpr(key, *_PLACE_COLUMNS, "_part AS _cell", "_points AS _pairs")
            .repartition(key, *_PLACE_COLUMNS, "_cell"),
            pairs="coalesce(sum(_pairs), 0)",
        )
        cell_size = subcell_size
        if stats["pairs"] <= PAIRS_PER_ROW * get_table_size(candidates).rows:
            break
    point_cells = points.withColumn("_cell", _grid_cell(cell_size, *_POINT_COLUMNS))
    return lookup_join(candidates, point_cells, [key, "_cell"], _POINT_COLUMNS).select(
        key, *_PLACE_COLUMNS, *_POINT_COLUMNS
    )


def _build_subcells(
    points: DataFrame, key: str, cell_size: float, subcell_size: float
) -> DataFrame:
    """Return the non-empty subcells of each cell, each with a bounding circle around its points."""
    diagonal = "hypot(max(latitude) - min(latitude), max(longitude) - min(longitude))"
    subcells = points.groupBy(
        key,
        _grid_cell(cell_size, *_POINT_COLUMNS).alias("_cell"),
        _grid_cell(subcell_size, *_POINT_COLUMNS).alias("_part"),
    )
    return subcells.agg(
        *aliased_exprs(
            _points="count(*)",
            _lat="min(latitude) / 2 + max(latitude) / 2",
            _lng="min(longitude) / 2 + max(longitude) / 2",
            _radius=f"{diagonal} / 2 * {_METRES_PER_DEGREE}D",
        )
    )


def _grid_cell(cell_size: float, lat: str, lng: str) -> Column:
    return F.struct(
        F.floor(F.col(lat) / cell_size).alias("row"),
        F.floor(F.col(lng) / cell_size).alias("column"),
    )
