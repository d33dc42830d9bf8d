"""Planned trips per route and hour, computed from the raw timetable.

The input is not cleaned: lookups use null-safe joins, and duplicate keys in the calendar or routes
fan out the matching trips. ``kerbline.operators.timetable`` builds the cleaned timetable.
``frequencies.txt`` is not read, so feeds that rely on it are undercounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import OTHER_DAYS
from kerbline.functions.gtfs import DAY_COLUMNS, gtfs_hour, service_day_type
from kerbline.functions.measures import headway_minutes
from kerbline.functions.rows import first_row
from kerbline.schemas import GTFS, PLAN_KEY
from kerbline.toolkit.frames import conform_to_schema, empty_frame
from kerbline.toolkit.joins import prepare_for_skew_join, join_null_safe


def first_departure(stop_times: DataFrame) -> DataFrame:
    """Return each trip's first non-null ``departure_time`` by stop sequence, even if malformed."""
    first_time = first_row("stop_sequence", "departure_time")["departure_time"]
    departures = stop_times.dropna(subset=["trip_id", "departure_time"])
    return departures.groupBy("trip_id").agg(first_time.alias("departure_time"))


def attach_departure(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add each trip's first ``departure_time`` and its hour of day ``hh``; null if unknown."""
    return (
        conform_to_schema(trips, GTFS["trips"])
        .join(prepare_for_skew_join(first_departure(stop_times)), "trip_id", "left")
        .withColumn("hh", gtfs_hour(F.col("departure_time")))
    )


def filter_timed_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null departure hour."""
    return trips.filter(F.col("hh").isNotNull())


def service_day_types(calendar: DataFrame) -> DataFrame:
    """Label every calendar row with its ``tipo_dia``. A missing day column means no service."""
    flags = [F.col(day) if day in calendar.columns else F.lit(0) for day in DAY_COLUMNS]
    return calendar.select("service_id", service_day_type(flags).alias("tipo_dia"))


def attach_day_type(trips: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Add ``tipo_dia``: null for an unknown service, and ``Outro`` if there is no calendar."""
    if calendar is None:
        return trips.withColumn("tipo_dia", F.lit(OTHER_DAYS))
    return join_null_safe(trips, service_day_types(calendar), ["service_id"], "left")


def attach_route(trips: DataFrame, routes: DataFrame | None) -> DataFrame:
    """Add the route's names and type; null for unknown routes, missing columns or no routes."""
    return join_null_safe(
        trips, _conform_routes(trips.sparkSession, routes), ["route_id"], "left"
    )


def trip_departures(
    trips: DataFrame,
    stop_times: DataFrame,
    calendar: DataFrame | None = None,
    routes: DataFrame | None = None,
) -> DataFrame:
    """Return every trip with its first departure, hour, day type and route."""
    return attach_route(
        attach_day_type(attach_departure(trips, stop_times), calendar), routes
    )


def planned_service(
    departing_trips: DataFrame,
    calendar: DataFrame | None = None,
    routes: DataFrame | None = None,
) -> DataFrame:
    """Count trips and approximate their headway per route, direction, day type and hour.

    ``departing_trips`` comes from :func:`attach_departure`. Trips and lookup rows are aggregated
    before the join, so duplicate keys multiply the counts without fanning out rows.
    """
    plan = filter_timed_trips(departing_trips).groupBy(
        "route_id", "service_id", "direction_id", "hh"
    )
    plan = plan.agg(F.count("*").alias("n_trips"))
    if calendar is None:
        plan = attach_day_type(plan, None)
    else:
        plan = _multiply_by_match_count(plan, service_day_types(calendar), "service_id")
    plan = _multiply_by_match_count(
        plan, _conform_routes(plan.sparkSession, routes), "route_id"
    )
    return plan.groupBy(*PLAN_KEY).agg(
        F.sum("n_trips").alias("qtd_viagens_planejadas"),
        headway_minutes(F.sum("n_trips")).alias("headway_medio_min"),
    )


def _multiply_by_match_count(
    plan: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    lookup_counts = lookup.groupBy(*lookup.columns).agg(F.count("*").alias("copies"))
    scaled_count = F.col("n_trips") * F.coalesce("copies", F.lit(1))
    joined = join_null_safe(plan, lookup_counts, [join_key], "left")
    return joined.withColumn("n_trips", scaled_count).drop("copies")


def _conform_routes(spark: SparkSession, routes: DataFrame | None) -> DataFrame:
    return (
        empty_frame(spark, GTFS["routes"])
        if routes is None
        else conform_to_schema(routes, GTFS["routes"])
    )
