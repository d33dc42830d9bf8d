"""Coordinate and distance expressions. Angles are in degrees and lengths in metres."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0
MAP_CELLS_PER_DEGREE = 200


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    lat: Column
    lon: Column


def point_from_prefix(prefix: str = "") -> Point:
    """Build a point from the columns ``{prefix}lat`` and ``{prefix}lon``."""
    return Point(F.col(f"{prefix}lat"), F.col(f"{prefix}lon"))


def is_valid_coordinate(point: Point) -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. Null and NaN fail."""
    in_range = point.lat.between(-90, 90) & point.lon.between(-180, 180)
    return point.lat.isNotNull() & point.lon.isNotNull() & in_range


def is_located(point: Point) -> Column:
    """Check for a valid coordinate other than (0, 0), the sentinel for "no signal"."""
    return is_valid_coordinate(point) & ((point.lat != 0) | (point.lon != 0))


def haversine_m(a: Point, b: Point) -> Column:
    """Compute the great-circle distance, which is exactly 0 for equal coordinates."""
    lat_term = F.pow(F.sin(F.radians(b.lat - a.lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(b.lon - a.lon) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat)) * lon_term
    )
    # For antipodal points, rounding can push the half chord above 1, where arcsine is undefined.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(half_chord), F.pi() / 2)


def to_millimetres(metres: Column) -> Column:
    """Round to whole millimetres so floating-point error does not affect ties or thresholds."""
    return F.floor(metres * 1000 + 0.5)


def to_cartesian(point: Point) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres."""
    lat = F.radians(point.lat)
    lon = F.radians(point.lon)
    axis_distance = EARTH_RADIUS_M * F.cos(lat)
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        EARTH_RADIUS_M * F.sin(lat),
    )


def get_map_cell(point: Point) -> dict[str, Column]:
    """Return the point's reporting grid cell. Cells span about 550 m from north to south."""
    return {
        "cell_y": F.floor(point.lat * MAP_CELLS_PER_DEGREE),
        "cell_x": F.floor(point.lon * MAP_CELLS_PER_DEGREE),
    }


def metres_per_degree_east(lat: Column) -> Column:
    """Return the length of one degree of longitude at the given latitude."""
    return METRES_PER_DEGREE * F.cos(F.radians(lat))


class Projection(NamedTuple):
    """The result of projecting a point onto a segment."""

    fraction: Column
    distance_m: Column


def project_on_segment(point: Point, start: Point, end: Point) -> Projection:
    """Project a point onto a segment, returning the fraction along it (0 to 1) and the distance.

    Uses a planar approximation centred on ``point``. A zero-length segment is treated as a point.
    """
    lon_scale = metres_per_degree_east(point.lat)
    x = (start.lon - point.lon) * lon_scale
    y = (start.lat - point.lat) * METRES_PER_DEGREE
    dx = (end.lon - start.lon) * lon_scale
    dy = (end.lat - start.lat) * METRES_PER_DEGREE
    unclamped = F.try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    fraction = F.least(F.greatest(unclamped, F.lit(0.0)), F.lit(1.0))
    return Projection(fraction, F.hypot(x + fraction * dx, y + fraction * dy))
