"""Walking access to bus service: transfers, stop clusters, addresses and neighbourhoods."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.address import NEIGHBOURHOOD_COLUMNS
from kerbline.functions.geo import haversine_m, is_valid_coordinate, point_from_prefix
from kerbline.operators.dimensions import get_stop_points
from kerbline.operators.geocoding import reverse_geocode
from kerbline.operators.schedule import departures_on
from kerbline.operators.timetable import Timetable
from kerbline.scratch import materialize
from kerbline.toolkit import grid
from kerbline.toolkit.graphs import component_roots
from kerbline.toolkit.joins import (
    prepare_for_skew_join,
    join_null_safe,
    materialize_lookup,
)
from kerbline.toolkit.nearest import nearest_site, shortlist, site_axes
from kerbline.toolkit.range_totals import totals_in_range

_POINT_COLUMNS = ["lat", "lon"]
_SITE_COLUMNS = ["site_lat", "site_lon"]


def find_walking_transfers(stops: DataFrame, max_m: float = 300) -> DataFrame:
    """Return each unordered pair of distinct stops within ``max_m`` of each other."""
    points = get_stop_points(stops)
    origins = points.withColumnRenamed("stop_id", "stop_a")
    destinations = grid.as_sites(points).withColumnRenamed("stop_id", "stop_b")
    pairs = grid.join_within_radius(origins, destinations, max_m).filter(
        "stop_a < stop_b"
    )
    return pairs.select("stop_a", "stop_b", "distance_m")


def cluster_stops(stops: DataFrame, link_m: float = 50) -> DataFrame:
    """Cluster stops, such as the bays of a terminal, by single linkage within ``link_m``.

    Stops in the same small grid cell form a clique and need no distance check, which avoids a
    pairwise join at dense terminals. Two cliques are linked if a stop in one is within range of
    its nearest neighbour in the other.
    """
    points = materialize(
        get_stop_points(stops).withColumn(
            "huddle", grid.clique_cell_id(point_from_prefix(), link_m)
        )
    )
    first_stop = F.min(F.struct("stop_id", *_POINT_COLUMNS))
    leaders = points.groupBy("huddle").agg(
        first_stop["stop_id"].alias("leader"),
        *[first_stop[name].alias(name) for name in _POINT_COLUMNS],
    )
    members = points.join(
        prepare_for_skew_join(leaders.drop(*_POINT_COLUMNS)), "huddle"
    )
    clique_points = materialize(members.select("leader", *_POINT_COLUMNS).distinct())

    # Each stop is within link_m of its leader, so a linked clique's leader is within 2 * link_m.
    candidates = grid.join_within_radius(
        clique_points.withColumnRenamed("leader", "src"),
        grid.as_sites(leaders),
        2 * link_m,
    )
    probes = candidates.filter("src < leader").select("src", "leader", *_POINT_COLUMNS)
    edges = (
        shortlist(probes, grid.as_sites(clique_points), ["leader"], site_axes())
        .filter(grid.site_in_range(link_m))
        .select("src", F.col("leader").alias("dst"))
    )

    roots = component_roots(edges).withColumnRenamed("node", "leader")
    clustered = members.join(roots, "leader", "left").withColumn(
        "cluster_id", F.coalesce("root", "leader")
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_stops"),
        F.avg("lat").alias("centre_lat"),
        F.avg("lon").alias("centre_lon"),
    )
    enriched = clustered.join(prepare_for_skew_join(cluster_stats), "cluster_id")
    return enriched.select("stop_id", *cluster_stats.columns)


def compute_address_stop_access(
    gazetteer: DataFrame, timetable: Timetable, max_m: float = 500
) -> DataFrame:
    """Find each place's nearest served stop, and count the stops and routes within ``max_m``."""
    places = gazetteer.filter(is_valid_coordinate(point_from_prefix())).select(
        "place_id", *_POINT_COLUMNS
    )
    distinct_points = places.select(*_POINT_COLUMNS).distinct()
    stop_routes = timetable.listed_calls.select("stop_id", "route_id").distinct()
    stop_routes = materialize(
        stop_routes.join(grid.as_sites(get_stop_points(timetable.stops)), "stop_id")
    )
    stops = stop_routes.drop("route_id").distinct()
    # Each stop has one row of weight 1 for the stop count, plus a null-weight row per route.
    weighted = stops.withColumn("weight", F.lit(1)).unionByName(
        stop_routes, allowMissingColumns=True
    )
    nearby_totals = totals_in_range(distinct_points, weighted, "route_id", max_m)
    return (
        nearest_site(places, stops, "stop_id", max_m)
        .join(prepare_for_skew_join(stops), "stop_id", "left")
        .join(prepare_for_skew_join(nearby_totals), _POINT_COLUMNS)
        .select(
            "place_id",
            F.col("stop_id").alias("nearest_stop_id"),
            haversine_m(point_from_prefix(), point_from_prefix("site_")).alias(
                "distance_m"
            ),
            F.col("weight").alias("n_stops"),
            F.col("n_labels").alias("n_routes"),
        )
    )


def aggregate_neighbourhood_service(
    timetable: Timetable, gazetteer: DataFrame, date: datetime.date
) -> DataFrame:
    """Count stops, departures, trips and routes per neighbourhood on the given date."""
    stops = reverse_geocode(
        get_stop_points(timetable.stops), gazetteer, fields=NEIGHBOURHOOD_COLUMNS
    )
    stops = materialize(stops.drop(*_POINT_COLUMNS))
    measures = {
        "n_served_stops": F.count_distinct("stop_id"),
        "n_departures": F.count("*"),
        "n_trips": F.count_distinct("trip_id"),
        "n_routes": F.count_distinct("route_id"),
    }
    service_counts = (
        departures_on(timetable, date)
        .join(materialize_lookup(stops), "stop_id")
        .groupBy(*NEIGHBOURHOOD_COLUMNS)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    stop_counts = stops.groupBy(*NEIGHBOURHOOD_COLUMNS).agg(
        F.count("*").alias("n_stops")
    )
    return join_null_safe(
        stop_counts, service_counts, NEIGHBOURHOOD_COLUMNS, "left"
    ).fillna(0, list(measures))
