"""Spatial distance joins implemented as equi-joins on grid cells.

The grid uses 3D Cartesian cubes rather than latitude/longitude cells, so cell size is uniform and
the poles and antimeridian need no special handling. Chord distance never exceeds great-circle
distance, so the cells near a point contain everything within the search radius.

By convention *points* have ``lat`` and ``lon``, and *sites* have ``site_lat`` and ``site_lon``.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    EARTH_RADIUS_M,
    Point,
    to_cartesian,
    haversine_m,
    to_millimetres,
    point_from_prefix,
)

# Covers floating-point error and rounding, which lets a match exceed the radius by 0.5 mm.
TOLERANCE_M = 0.01

# A cell's three indices are packed into one bigint, which imposes a minimum cell size.
_STRIDES = (1 << 42, 1 << 21, 1)
_SMALLEST_CELL_M = 7.0


def as_sites(points: DataFrame) -> DataFrame:
    """Rename the coordinate columns for use as the sites side of a distance join."""
    return points.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def grid_cell_id(point: Point, cell_m: float) -> Column:
    """Return the ID of the grid cell containing ``point``."""
    if cell_m < _SMALLEST_CELL_M:
        raise ValueError(f"grid cells must be at least {_SMALLEST_CELL_M} m wide")
    return sum(
        F.floor(coord / cell_m) * stride
        for coord, stride in zip(to_cartesian(point), _STRIDES)
    )


def clique_cell_id(point: Point, radius_m: float) -> Column:
    """Return the cell ID on a grid where points sharing a cell are at most ``radius_m`` apart."""
    return grid_cell_id(point, 0.99 * radius_m / math.sqrt(3))


def search_cell_m(radius_m: float) -> float:
    """Return the smallest cell size at which a radius search spans at most two cells per axis."""
    return max(2 * (radius_m + 2 * TOLERANCE_M), _SMALLEST_CELL_M)


def replicate_sites_to_cells(
    sites: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Replicate each site to every ``cell`` (at most eight) that could contain a point in range.

    A ``cell_m`` above :func:`search_cell_m` reduces replication but yields more candidate pairs.
    """
    padded_radius_m = radius_m + TOLERANCE_M
    coords = to_cartesian(point_from_prefix("site_"))
    min_indices = [F.floor((coord - padded_radius_m) / cell_m) for coord in coords]
    offsets = {
        f"step_{axis}": (F.floor((coord + padded_radius_m) / cell_m) - min_index)
        * stride
        for axis, coord, min_index, stride in zip("xyz", coords, min_indices, _STRIDES)
    }
    corner_id = sum(
        min_index * stride for min_index, stride in zip(min_indices, _STRIDES)
    )
    cell_ids = [
        sum(map(F.col, offset_cols), F.col("corner"))
        for n_axes in range(len(offsets) + 1)
        for offset_cols in itertools.combinations(offsets, n_axes)
    ]
    return (
        sites.withColumns({"corner": corner_id, **offsets})
        .withColumn("cell", F.explode(F.array_distinct(F.array(*cell_ids))))
        .drop("corner", *offsets)
    )


def max_lat_delta(radius_m: float) -> float:
    """Return the maximum latitude difference, in degrees, between points within ``radius_m``."""
    return math.degrees((radius_m + TOLERANCE_M) / EARTH_RADIUS_M)


def max_lon_delta(point: Point, radius_m: float) -> Column:
    """Return the maximum longitude difference, in degrees, within ``radius_m`` of ``point``.

    Falls back to 360 near a pole or the antimeridian, where any difference is possible.
    """
    max_abs_lat = F.abs(point.lat) + max_lat_delta(radius_m)
    lon_delta = max_lat_delta(radius_m) / F.cos(F.radians(max_abs_lat))
    return F.when(
        (max_abs_lat < 90) & (F.abs(point.lon) + lon_delta < 180), lon_delta
    ).otherwise(360.0)


def in_range(point_a: Point, point_b: Point, radius_m: float) -> Column:
    """Check whether two points are within ``radius_m`` of each other, at millimetre precision."""
    within_lat_bounds = F.abs(point_a.lat - point_b.lat) <= max_lat_delta(radius_m)
    return within_lat_bounds & (
        to_millimetres(haversine_m(point_a, point_b)) <= radius_m * 1000
    )


def site_in_range(radius_m: float) -> Column:
    """Check whether a joined point is within ``radius_m`` of its site."""
    return in_range(point_from_prefix(), point_from_prefix("site_"), radius_m)


def join_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join each point to every site within ``radius_m`` and add a ``distance_m`` column."""
    cell_m = search_cell_m(radius_m)
    return (
        points.withColumn("cell", grid_cell_id(point_from_prefix(), cell_m))
        .join(replicate_sites_to_cells(sites, radius_m, cell_m), "cell")
        .filter(site_in_range(radius_m))
        .withColumn(
            "distance_m", haversine_m(point_from_prefix(), point_from_prefix("site_"))
        )
        .drop("cell")
    )
