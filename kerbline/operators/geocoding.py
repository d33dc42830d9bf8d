"""Reverse geocoding as a join with a gazetteer: a table of known places and their addresses.

The gazetteer has a unique ``place_id``, ``lat``, ``lon`` and the geocoder's JSON ``response``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.address import (
    ADDRESS_KEYS,
    NEIGHBOURHOOD_COLUMNS,
    extract_address_fields,
    parse_address,
)
from kerbline.functions.geo import is_located, is_valid_coordinate, point_from_prefix
from kerbline.functions.rows import select_struct_fields
from kerbline.operators.dimensions import COORDINATE_COLUMNS
from kerbline.schemas import HOUR
from kerbline.toolkit.grid import as_sites
from kerbline.toolkit.nearest import nearest_site

MAX_ADDRESS_DISTANCE_M = 150


def reverse_geocode(
    points: DataFrame,
    gazetteer: DataFrame,
    max_distance_m: float = MAX_ADDRESS_DISTANCE_M,
    fields: Sequence[str] = tuple(ADDRESS_KEYS),
) -> DataFrame:
    """Add the address ``fields`` of the place nearest to each row's ``lat`` and ``lon``.

    The fields are null if no place is within ``max_distance_m``. They are also null if the nearest
    place has no usable response, because falling back to a farther one would give the wrong street.
    Points with invalid coordinates are dropped.
    """
    places = (
        gazetteer.filter(is_valid_coordinate(point_from_prefix()))
        .withColumn("address", parse_address(F.col("response")))
        .withColumns(extract_address_fields(F.col("address")))
        .withColumn("place", F.struct("place_id", *fields))
    )
    nearest = nearest_site(
        points.filter(is_valid_coordinate(point_from_prefix())),
        as_sites(places),
        "place",
        max_distance_m,
    )
    return nearest.select(*points.columns, *select_struct_fields("place", *fields))


def attach_address(stops: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join stops to addresses on exact coordinates; unmatched stops get a null address."""
    address_lookup = addresses.withColumnsRenamed(
        dict(zip(("lat", "lon"), COORDINATE_COLUMNS))
    )
    return stops.join(address_lookup, list(COORDINATE_COLUMNS), "left").select(
        *stops.columns, *ADDRESS_KEYS
    )


def neighbourhood_fleet(positions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count records, distinct vehicles and distinct lines per neighbourhood and collection hour."""
    return (
        reverse_geocode(
            positions.filter(is_located(point_from_prefix())),
            gazetteer,
            fields=NEIGHBOURHOOD_COLUMNS,
        )
        .groupBy(*HOUR, *NEIGHBOURHOOD_COLUMNS, "prefixo", "cod_linha")
        .count()
        .groupBy(*HOUR, *NEIGHBOURHOOD_COLUMNS)
        .agg(
            F.sum("count").alias("qtd_registros"),
            F.count_distinct("prefixo").alias("frota_ativa"),
            F.count_distinct("cod_linha").alias("n_lines"),
        )
    )
