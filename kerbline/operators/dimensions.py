"""Build the route and stop dimension tables from a timetable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.errors import MissingColumnsError
from kerbline.functions.geo import is_located, point_from_prefix
from kerbline.functions.gtfs import coordinate

# The GTFS columns that the silver tables keep, in their published order.
ROUTE_COLUMNS = (
    "route_id",
    "agency_id",
    "route_short_name",
    "route_long_name",
    "route_desc",
    "route_type",
    "route_url",
)
STOP_COLUMNS = (
    "stop_id",
    "stop_code",
    "stop_name",
    "stop_desc",
    "stop_lat",
    "stop_lon",
    "zone_id",
    "stop_url",
    "location_type",
    "parent_station",
)
COORDINATE_COLUMNS = ("stop_lat", "stop_lon")

STATION_LOCATION_TYPE = 1


def select_routes(routes: DataFrame) -> DataFrame:
    """Select the published route columns that are present in the feed."""
    return _select_existing_columns(routes, ROUTE_COLUMNS, "routes")


def select_stops(stops: DataFrame) -> DataFrame:
    """Select the published stop columns that are present in the feed."""
    return _select_existing_columns(stops, STOP_COLUMNS, "stops")


def coerce_coordinates(stops: DataFrame) -> DataFrame:
    """Cast the coordinate columns to numbers; non-numeric values become null."""
    existing_columns = [name for name in COORDINATE_COLUMNS if name in stops.columns]
    return stops.withColumns(
        {name: coordinate(F.col(name)) for name in existing_columns}
    )


def has_location(stops: DataFrame) -> Column:
    """Check that both coordinates are non-null. Always true if either column is missing."""
    if not set(COORDINATE_COLUMNS) <= set(stops.columns):
        return F.lit(True)
    return F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()


def drop_unlocated_stops(stops: DataFrame) -> DataFrame:
    """Drop stops with a null coordinate. Coordinate ranges are not validated."""
    return stops.filter(has_location(stops))


def clean_stops(stops: DataFrame) -> DataFrame:
    """Transform raw GTFS stops into the silver stops table."""
    return drop_unlocated_stops(coerce_coordinates(select_stops(stops)))


def get_distinct_coordinates(stops: DataFrame) -> DataFrame:
    """Return the distinct coordinate pairs as ``lat`` and ``lon``."""
    missing = [name for name in COORDINATE_COLUMNS if name not in stops.columns]
    if missing:
        raise MissingColumnsError(f"the stops table lacks {', '.join(missing)}")
    return stops.select(
        F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")
    ).distinct()


def get_stop_points(stops: DataFrame) -> DataFrame:
    """Return one valid point per ``stop_id``, choosing the lowest ``lat``, then ``lon``."""
    valid_stops = coerce_coordinates(stops).filter(
        (F.col("stop_id") != "") & is_located(point_from_prefix("stop_"))
    )
    min_point = F.min(F.struct(*COORDINATE_COLUMNS))
    return valid_stops.groupBy("stop_id").agg(
        min_point["stop_lat"].alias("lat"), min_point["stop_lon"].alias("lon")
    )


def get_terminal_points(stops: DataFrame) -> DataFrame:
    """Return the coordinates of stops that the feed marks as stations."""
    stations = stops.filter(F.col("location_type") == STATION_LOCATION_TYPE)
    return get_stop_points(stops).join(stations, "stop_id", "left_semi")


def _select_existing_columns(
    df: DataFrame, columns: Sequence[str], table: str
) -> DataFrame:
    if set(columns).isdisjoint(df.columns):
        raise MissingColumnsError(
            f"the {table} file has none of the columns {', '.join(columns)}"
        )
    return df.select(*[name for name in columns if name in df.columns])
