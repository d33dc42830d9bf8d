"""Graph analysis of the stop network: components, centrality, route overlap and reachability."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.timetable import Timetable
from kerbline.scratch import materialize
from kerbline.toolkit.graphs import component_roots, pagerank, propagate_min_labels
from kerbline.toolkit.joins import prepare_for_skew_join, materialize_lookup
from kerbline.toolkit.sequences import max_aggregate, min_aggregate

# Only trips with at most this many calls are deduplicated by stop pattern.
_MAX_COMPARED_CALLS = 1_000


def network_components(timetable: Timetable) -> DataFrame:
    """Label each served stop with its connected component, where trips connect stops."""
    calls = materialize(timetable.listed_calls.select("trip_id", "stop_id", "route_id"))
    # Linking each stop of a trip to one anchor gives the same components as linking every pair.
    anchors = prepare_for_skew_join(
        calls.groupBy("trip_id").agg(F.min("stop_id").alias("dst"))
    )
    edges = calls.join(anchors.hint("merge"), "trip_id")
    roots = component_roots(edges.withColumnRenamed("stop_id", "src"))
    labelled_stops = materialize(
        calls.select("stop_id", "route_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "stop_id"), "stop_id", "left")
        .select(
            "stop_id", "route_id", F.coalesce("root", "stop_id").alias("component_id")
        )
    )
    components = labelled_stops.groupBy("component_id").agg(
        F.count_distinct("stop_id").alias("n_stops"),
        F.count_distinct("route_id").alias("n_routes"),
    )
    return (
        labelled_stops.select("stop_id", "component_id")
        .distinct()
        .join(prepare_for_skew_join(components), "component_id")
        .select("stop_id", *components.columns)
    )


def stop_importance(
    timetable: Timetable, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score stops by PageRank, weighting edges between consecutive stops by trip count."""
    previous_stop_agg = {
        "previous": max_aggregate(F.struct("stop_sequence", "stop_id"))
    }
    edges = materialize(
        timetable.along_trips(timetable.listed_calls, previous_stop_agg)
        .groupBy(F.col("previous.stop_id").alias("src"), F.col("stop_id").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    stops = edges.select(F.col("dst").alias("node")).distinct()
    scores = pagerank(stops, edges.filter("src != dst"), iterations, damping)
    return scores.withColumnRenamed("node", "stop_id")


def route_overlap(timetable: Timetable, min_shared: int = 3) -> DataFrame:
    """Find the pairs of routes that share at least ``min_shared`` stops.

    A self-join on every stop would be quadratic at a central terminal, so prefix filtering excludes
    each route's ``min_shared - 1`` busiest stops (its hubs). A qualifying pair must share a stop
    that is a hub of neither route, so hubs are looked up only for those candidate pairs.
    """
    route_stops = materialize(
        timetable.listed_calls.select("route_id", "stop_id").dropna().distinct()
    )
    busiest_first = Window.partitionBy("route_id").orderBy(F.desc("count"), "stop_id")
    hubs = (
        route_stops.join(
            prepare_for_skew_join(route_stops.groupBy("stop_id").count()), "stop_id"
        )
        .withColumn("place", F.row_number().over(busiest_first))
        .filter(F.col("place") < min_shared)
        .groupBy("route_id")
        .agg(F.collect_list("stop_id").alias("hubs"))
    )
    stop_counts = route_stops.groupBy("route_id").agg(F.count("*").alias("n_stops"))
    routes = materialize(
        stop_counts.join(hubs, "route_id", "left").withColumn(
            "hubs", F.coalesce("hubs", F.array())
        )
    )
    non_hubs = route_stops.join(routes, "route_id").filter(
        ~F.array_contains("hubs", F.col("stop_id"))
    )
    non_hubs = non_hubs.select(*route_stops.columns)

    def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        names = {
            "route_id": "route",
            "n_stops": "n_stops",
            "hubs": "hubs",
            "serves": "serves",
        }
        return df.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in names.items()}
        )

    membership = route_stops.withColumn("serves", F.lit(True))
    n_shared = F.col("n_shared")
    size_a = F.col("n_stops_a")
    size_b = F.col("n_stops_b")
    return (
        with_suffix(non_hubs, "a")
        .join(with_suffix(non_hubs, "b"), "stop_id")
        .filter("route_a < route_b")
        .groupBy("route_a", "route_b")
        .agg(F.count("*").alias("n_quiet"))
        .join(with_suffix(routes, "a"), "route_a")
        .join(with_suffix(routes, "b"), "route_b")
        .withColumn("stop_id", F.explode_outer(F.array_union("hubs_a", "hubs_b")))
        .join(with_suffix(membership, "a"), ["route_a", "stop_id"], "left")
        .join(with_suffix(membership, "b"), ["route_b", "stop_id"], "left")
        .groupBy("route_a", "route_b", "n_stops_a", "n_stops_b")
        .agg(
            (F.max("n_quiet") + F.count_if(F.expr("serves_a AND serves_b"))).alias(
                "n_shared"
            )
        )
        .filter(n_shared >= min_shared)
        .withColumn("jaccard", n_shared / (size_a + size_b - n_shared))
        .withColumn("containment", n_shared / F.least(size_a, size_b))
    )


def rides_from_terminals(timetable: Timetable) -> DataFrame:
    """Find the minimum number of rides from any terminal to each stop, and the origin stop.

    Ties are broken by the smallest origin stop ID. Unreachable stops have nulls.
    """
    calls = materialize(_calls_of_distinct_patterns(timetable))

    def expand_by_one_ride(reached: DataFrame) -> DataFrame:
        trip_calls = _calls_of_boarded_trips(calls, reached, F.lit(True))
        labelled_calls = timetable.along_trips(
            trip_calls, {"best": min_aggregate(F.col("label"))}
        )
        return labelled_calls.filter(F.col("best").isNotNull()).select(
            F.col("stop_id").alias("node"),
            F.col("best")
            .withField("n_rides", F.col("best.n_rides") + 1)
            .alias("label"),
        )

    initial_label = F.struct(
        F.lit(0).cast("bigint").alias("n_rides"), F.col("node").alias("origin_stop_id")
    )
    origins = _terminal_bays(timetable.stops, calls).withColumn("label", initial_label)
    reached = propagate_min_labels(origins, expand_by_one_ride).select(
        F.col("node").alias("stop_id"), "label.*"
    )
    return calls.select("stop_id").distinct().join(reached, "stop_id", "left")


def earliest_arrival(
    timetable: Timetable, date: datetime.date, start_s: int
) -> DataFrame:
    """Compute the earliest arrival at each stop when leaving any terminal at ``start_s``.

    Assumes zero transfer time and no walking between stops.
    """
    calls = timetable.on(date).calls.filter(F.col("departure_s") >= start_s)
    calls = materialize(
        calls.select("trip_id", "stop_sequence", "stop_id", "departure_s")
    )
    departure = F.col("departure_s")

    def expand_by_one_ride(reached: DataFrame) -> DataFrame:
        trip_calls = _calls_of_boarded_trips(
            calls, reached, F.col("label") <= departure
        )
        boarding_agg = {
            "boarded_s": min_aggregate(F.when(F.isnotnull("label"), departure))
        }
        reachable_calls = timetable.along_trips(trip_calls, boarding_agg).filter(
            F.col("boarded_s") <= departure
        )
        return reachable_calls.select(
            F.col("stop_id").alias("node"), departure.alias("label")
        )

    origins = _terminal_bays(timetable.stops, timetable.listed_calls)
    reached = propagate_min_labels(
        origins.withColumn("label", F.lit(start_s).cast("bigint")), expand_by_one_ride
    )
    return reached.select(
        F.col("node").alias("stop_id"),
        F.col("label").alias("arrival_s"),
        (F.col("label") - start_s).alias("travel_s"),
    )


def _calls_of_boarded_trips(
    calls: DataFrame, reached: DataFrame, time_condition: Column
) -> DataFrame:
    """Return all calls of trips boardable at a reached stop, with its ``label`` at those calls."""
    can_board = (F.col("stop_id") == F.col("node")) & time_condition
    trips = calls.join(reached, can_board, "left_semi").select("trip_id")
    return calls.join(trips, "trip_id", "left_semi").join(reached, can_board, "left")


def _terminal_bays(stops: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the served stops that have a parent station, as a ``node`` column."""
    bays = stops.filter(F.col("parent_station").isNotNull())
    served_stops = calls.select("stop_id").distinct()
    return served_stops.join(bays, "stop_id", "left_semi").withColumnRenamed(
        "stop_id", "node"
    )


def _calls_of_distinct_patterns(timetable: Timetable) -> DataFrame:
    """Return the calls of one trip per stop pattern, and of all trips too long to compare."""
    calls = timetable.calls.select("trip_id", "call_no", "stop_sequence", "stop_id")
    stop_pattern = F.sort_array(F.collect_list(F.struct("call_no", "stop_id")))[
        "stop_id"
    ]
    long_trip_key = F.when(F.size("stop_ids") > _MAX_COMPARED_CALLS, F.col("trip_id"))
    representative_trips = (
        calls.filter(F.col("call_no") <= _MAX_COMPARED_CALLS + 1)
        .groupBy("trip_id")
        .agg(stop_pattern.alias("stop_ids"))
        .groupBy("stop_ids", long_trip_key)
        .agg(F.min("trip_id").alias("trip_id"))
    )
    return calls.join(
        materialize_lookup(representative_trips), "trip_id", "left_semi"
    ).drop("call_no")
