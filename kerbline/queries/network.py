"""Queries on the connectivity and coverage of the stop network."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.clock import HOUR_S
from kerbline.operators import access, network
from kerbline.queries.dataset import Dataset
from kerbline.queries.timetable import DEFAULT_SERVICE_DATE

DEFAULT_START_S = 7 * HOUR_S


def walking_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of stops within 300 metres of each other."""
    return access.find_walking_transfers(Dataset(spark, data_dir).stops())


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stops, such as those on opposite sides of a street, into stop areas."""
    return access.cluster_stops(Dataset(spark, data_dir).stops())


def address_stop_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest served stop within walking distance of each gazetteer address."""
    dataset = Dataset(spark, data_dir)
    return access.compute_address_stop_access(
        dataset.gazetteer(), dataset.timetable("stops")
    )


def neighbourhood_service(
    spark: SparkSession, data_dir: str, date: datetime.date = DEFAULT_SERVICE_DATE
) -> DataFrame:
    """Count stops, routes and departures per neighbourhood on a given date."""
    dataset = Dataset(spark, data_dir)
    return access.aggregate_neighbourhood_service(
        dataset.timetable("stops", "calendar"), dataset.gazetteer(), date
    )


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of routes that share at least three stops."""
    return network.route_overlap(Dataset(spark, data_dir).timetable())


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of stops linked by trips."""
    return network.network_components(Dataset(spark, data_dir).timetable())


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's centrality in the network of planned trips."""
    return network.stop_importance(Dataset(spark, data_dir).timetable())


def rides_from_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides needed to reach each stop from any terminal."""
    return network.rides_from_terminals(Dataset(spark, data_dir).timetable("stops"))


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    date: datetime.date = DEFAULT_SERVICE_DATE,
    start_s: int = DEFAULT_START_S,
) -> DataFrame:
    """Compute the earliest arrival at each stop, leaving any terminal at ``start_s`` on ``date``."""
    timetable = Dataset(spark, data_dir).timetable("stops", "calendar")
    return network.earliest_arrival(timetable, date, start_s)
