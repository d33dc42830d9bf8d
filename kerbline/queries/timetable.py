"""Queries that load the GTFS timetable and summarise the planned service."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import planning, schedule
from kerbline.plans import timetable as loads
from kerbline.queries.dataset import Dataset

DEFAULT_SERVICE_DATE = datetime.date(2025, 9, 10)


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the routes file into the silver routes table."""
    lake = Dataset(spark, data_dir).lake_with_feed("routes")
    loads.load_routes(lake)
    return lake.routes.read()


def load_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stops file, casting coordinates to numbers and dropping stops without them."""
    lake = Dataset(spark, data_dir).lake_with_feed("stops")
    loads.load_stops(lake)
    return lake.stops.read()


def stops_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each stop that has coordinates to the nearest gazetteer address."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake_with_feed("stops")
    loads.load_stops(lake)
    loads.geocode_stops(lake, dataset.gazetteer())
    return lake.stops_with_address.read()


def planned_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write planned trips and approximate headway per route, direction, day type and hour."""
    lake = Dataset(spark, data_dir).lake_with_feed(
        "routes", "trips", "stop_times", "calendar"
    )
    loads.load_routes(lake)
    loads.build_planned_service(lake)
    return lake.planned_service.read()


def planned_service_bare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the planned service table for a feed without calendar or routes files."""
    lake = Dataset(spark, data_dir).lake_with_feed("trips", "stop_times")
    loads.build_planned_service(lake)
    return lake.planned_service.read()


def trip_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every planned trip with its first departure, hour, day type and route."""
    feed = Dataset(spark, data_dir).timetable("routes", "calendar").as_in_files()
    return planning.trip_departures(
        feed.trips, feed.stop_times, feed.calendar, feed.routes
    )


def timetable_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ordered stop calls, one per trip and stop sequence, with missing times filled in."""
    return Dataset(spark, data_dir).timetable().calls


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled headways per route, direction, service and hour."""
    return schedule.scheduled_headways(Dataset(spark, data_dir).timetable())


def planned_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned trips per route, direction and calendar date."""
    return schedule.planned_trips_by_date(
        Dataset(spark, data_dir).timetable("calendar")
    )


def planned_vehicle_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak vehicle requirement per route and service."""
    return schedule.planned_vehicle_demand(Dataset(spark, data_dir).timetable())


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each route's distinct stop sequences with their length and trip count."""
    return schedule.route_patterns(Dataset(spark, data_dir).timetable("stops"))


def stop_service_levels(
    spark: SparkSession, data_dir: str, date: datetime.date = DEFAULT_SERVICE_DATE
) -> DataFrame:
    """Report each stop's departures, routes, service span and longest wait on a given date."""
    timetable = Dataset(spark, data_dir).timetable("stops", "calendar")
    return schedule.stop_service_levels(timetable, date)
