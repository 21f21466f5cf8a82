"""Projections and distances for WGS84 coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcover.config import BoundingBox
from pedalcover.functions.numbers import all_finite

# Web-Mercator sphere radius and mean Earth radius, in metres.
MERCATOR_RADIUS_M = 6378137.0
EARTH_RADIUS_M = 6371000.0


def in_box(lat: str, lng: str, box: BoundingBox) -> Column:
    """True if the point is inside the bounding box or on its boundary. False for NaN."""
    return F.expr(
        f"{lat} >= {box.min_lat}D AND {lat} <= {box.max_lat}D "
        f"AND {lng} >= {box.min_lng}D AND {lng} <= {box.max_lng}D"
    )


def is_geocoded(lat: str, lng: str) -> Column:
    """True if both coordinates are finite and non-zero. Sources use 0 for a missing coordinate."""
    return all_finite(lat, lng) & F.expr(f"{lat} != 0 AND {lng} != 0")


def mercator_x(lng: str) -> Column:
    return F.expr(f"{MERCATOR_RADIUS_M}D * radians({lng})")


def mercator_y(lat: str) -> Column:
    """Project latitude to Web-Mercator y. Null at and beyond the poles, where the projection is undefined."""
    return F.expr(
        f"CASE WHEN abs({lat}) < 90 "
        f"THEN {MERCATOR_RADIUS_M}D * ln(tan(pi() / 4 + radians({lat}) / 2)) END"
    )


def mercator_to_lng(x: Column) -> Column:
    return F.degrees(x / MERCATOR_RADIUS_M)


def mercator_to_lat(y: Column) -> Column:
    return F.degrees(F.atan(F.sinh(y / MERCATOR_RADIUS_M)))


def grid_cell(lat: str, lng: str, cell_size_m: float) -> dict[str, Column]:
    """Return cell_x and cell_y of the square Web-Mercator grid cell that contains the point."""
    return {
        "cell_x": F.floor(mercator_x(lng) / cell_size_m),
        "cell_y": F.floor(mercator_y(lat) / cell_size_m),
    }


def tangent_plane(
    lat: str, lng: str, centre: tuple[float, float]
) -> tuple[Column, Column]:
    """Return east and north offsets in metres, using an orthographic projection around the centre.

    This projection never overestimates distance, anywhere on Earth, so points that are close on
    the ground are at least as close once projected. Distortion is negligible near the centre.
    """
    sin_centre = math.sin(math.radians(centre[0]))
    cos_centre = math.cos(math.radians(centre[0]))
    delta_lng = f"radians({lng} - ({centre[1]}D))"
    east = f"cos(radians({lat})) * sin({delta_lng})"
    north = (
        f"{cos_centre}D * sin(radians({lat})) "
        f"- ({sin_centre}D) * cos(radians({lat})) * cos({delta_lng})"
    )
    return F.expr(f"{EARTH_RADIUS_M}D * {east}"), F.expr(
        f"{EARTH_RADIUS_M}D * ({north})"
    )


def great_circle_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Build a SQL expression for the haversine distance in metres. Coordinates must be finite."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    return f"2 * {EARTH_RADIUS_M}D * asin(sqrt(least(1D, greatest(0D, {haversine}))))"


def great_circle_m(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the haversine distance in metres; null unless all four coordinates are finite."""
    return F.when(
        all_finite(lat1, lng1, lat2, lng2),
        F.expr(great_circle_sql(lat1, lng1, lat2, lng2)),
    )
