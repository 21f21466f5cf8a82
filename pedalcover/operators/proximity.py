"""Spatial and spatiotemporal proximity joins, implemented as equi-joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.config import GROUND, METRICS, BoundingBox
from pedalcover.functions import geo, times
from pedalcover.functions.numbers import all_finite
from pedalcover.operators.columns import with_columns_once
from pedalcover.operators.joins import skew_aware_join
from pedalcover.operators.staging import materialize, get_table_size

# Padding added to the search radius, in metres or seconds, to allow for rounding error.
_MARGIN = 1.0
_BYTES_PER_AXIS = 16


@dataclass(frozen=True)
class TimeWindow:
    """The point and site timestamp columns, and the maximum difference between them in seconds."""

    point_time: str
    site_time: str
    seconds: int


def radius_join(
    points: DataFrame,
    sites: DataFrame,
    site_columns: Sequence[str],
    radius_m: float,
    metric: str,
    window: TimeWindow | None = None,
    centre: tuple[float, float] = BoundingBox().centre,
) -> DataFrame:
    """Join each point to every site within `radius_m`, returning each pair once.

    Both inputs need latitude and longitude columns. The result has the point columns, `site_columns`,
    site_lat, site_lng and distance_m. `centre` is the approximate centre of the data; it improves
    candidate pruning for the ground metric and never affects the result.

    Each site is replicated to every cell that its search radius overlaps. Points, the larger side, map to
    one cell each, so no pair is duplicated. Smaller cells give fewer false positives but more
    replication, so a site spans 3 x 3 cells in space, or 2 x 2 x 2 in space and time.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    sites = materialize(sites)
    targets = sites.selectExpr(
        *site_columns, "latitude AS site_lat", "longitude AS site_lng"
    )
    targets = _project_to_plane(
        targets, "_site", "site_lat", "site_lng", metric, centre
    )
    probes = _project_to_plane(
        points, "_point", "latitude", "longitude", metric, centre
    )
    radii = _search_radius_by_axis(radius_m, window.seconds if window else None)
    if window:
        targets = targets.withColumn("_site_t", times.epoch_seconds(window.site_time))
        probes = probes.withColumn("_point_t", times.epoch_seconds(window.point_time))

    span = 2 if window else 3
    targets = _explode_to_overlapping_cells(targets, radii, span)
    probes = probes.withColumns(
        {
            f"_cell_{axis}": _cell_index(F.col(f"_point_{axis}"), radius, span)
            for axis, radius in radii.items()
        }
    )

    sites_size = get_table_size(sites)
    target_bytes = span ** len(radii) * (
        sites_size.bytes + sites_size.rows * len(radii) * _BYTES_PER_AXIS
    )
    pairs = skew_aware_join(
        probes, targets, [f"_cell_{axis}" for axis in radii], target_bytes
    )

    # Prefilter with cheap arithmetic to drop most candidates before the trigonometric and timestamp functions.
    squared_distance_sql = " + ".join(
        f"(_point_{axis} - _site_{axis}) * (_point_{axis} - _site_{axis})"
        for axis in "xy"
    )
    pairs = pairs.filter(f"{squared_distance_sql} <= {radii['x'] ** 2}D")
    if window:
        pairs = pairs.filter(f"abs(_point_t - _site_t) <= {radii['t']}D")
        pairs = pairs.filter(
            times.within_seconds_sql(
                window.point_time, window.site_time, window.seconds
            )
        )
    if metric == GROUND:
        ground_distance = geo.great_circle_m(
            "latitude", "longitude", "site_lat", "site_lng"
        )
        pairs = with_columns_once(pairs, {"distance_m": ground_distance})
    else:
        pairs = pairs.withColumn("distance_m", F.expr(f"sqrt({squared_distance_sql})"))
    return pairs.filter(F.col("distance_m") <= radius_m).select(
        *points.columns, *site_columns, "site_lat", "site_lng", "distance_m"
    )


@dataclass(frozen=True)
class SpaceTimeGrid:
    """A spatiotemporal grid with 64-bit hashed cell IDs and a cell size of `edge` times the search radius.

    An event near a site always falls in a cell that overlaps the site's search range, but an event in such
    a cell is not necessarily near the site.
    """

    radius_m: float
    seconds: int
    edge: float
    centre: tuple[float, float] = BoundingBox().centre

    def cell(self, lat: str, lng: str, timestamp: str) -> Column:
        """Return an event's cell ID, or null unless it has a timestamp and finite coordinates."""
        indices = [F.floor(coord) for coord in self._places(lat, lng, timestamp)]
        return F.when(
            all_finite(lat, lng) & F.isnotnull(timestamp), F.xxhash64(*indices)
        )

    def cells_reached(self, lat: str, lng: str, timestamp: str) -> Column:
        """Count the cells in a site's search range. The site must have a timestamp and finite coordinates."""
        return math.prod(
            last - first + 1 for first, last in self._ranges(lat, lng, timestamp)
        )

    def in_reached_cells(
        self, sites: DataFrame, lat: str, lng: str, timestamp: str
    ) -> DataFrame:
        """Explode each site to one row per `cell` in its search range. Requires timestamps and finite coordinates."""
        axes = ["_x", "_y", "_t"]
        for axis, (first, last) in zip(
            axes, self._ranges(lat, lng, timestamp), strict=True
        ):
            sites = sites.withColumn(axis, F.explode(F.sequence(first, last)))
        return sites.withColumn("cell", F.xxhash64(*axes)).drop(*axes)

    def _places(self, lat: str, lng: str, timestamp: str) -> list[Column]:
        position = (
            *geo.tangent_plane(lat, lng, self.centre),
            times.epoch_seconds(timestamp),
        )
        radii = _search_radius_by_axis(self.radius_m, self.seconds).values()
        return [
            value / (self.edge * radius)
            for value, radius in zip(position, radii, strict=True)
        ]

    def _ranges(
        self, lat: str, lng: str, timestamp: str
    ) -> list[tuple[Column, Column]]:
        radius = 1 / self.edge
        return [
            (F.floor(coord - radius), F.floor(coord + radius))
            for coord in self._places(lat, lng, timestamp)
        ]


def _search_radius_by_axis(radius_m: float, seconds: int | None) -> dict[str, float]:
    time_radius = {} if seconds is None else {"t": seconds + _MARGIN}
    return {"x": radius_m + _MARGIN, "y": radius_m + _MARGIN, **time_radius}


def _cell_index(value: Column, radius: float, span: int) -> Column:
    """Return the cell index along one axis, with cells sized so that a search range covers at most `span` of them."""
    return F.floor(value / (2 * radius / (span - 1)))


def _explode_to_overlapping_cells(
    sites: DataFrame, radii: Mapping[str, float], span: int
) -> DataFrame:
    for axis, radius in radii.items():
        first_cell = _cell_index(F.col(f"_site_{axis}") - radius, radius, span)
        cells = F.array(
            *(F.try_add(first_cell, F.lit(offset)) for offset in range(span))
        )
        sites = sites.withColumn(f"_cell_{axis}", F.explode(cells))
    return sites


def _project_to_plane(
    df: DataFrame,
    prefix: str,
    lat: str,
    lng: str,
    metric: str,
    centre: tuple[float, float],
) -> DataFrame:
    """Keep rows with finite coordinates and project them to a plane that never overestimates the metric's distance."""
    if metric == GROUND:
        x, y = geo.tangent_plane(lat, lng, centre)
    else:
        x, y = geo.mercator_x(lng), geo.mercator_y(lat)
    return df.filter(all_finite(lat, lng)).withColumns(
        {f"{prefix}_x": x, f"{prefix}_y": y}
    )
