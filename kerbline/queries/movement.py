"""Queries on vehicle movement and schedule adherence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import (
    adherence,
    bunching,
    comparison,
    delivery,
    diversions,
    forecasts,
    matching,
    movement,
    shapes,
    sketches,
)
from kerbline.plans.timetable import publish_operated_timetable
from kerbline.queries.dataset import Dataset


def clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions to one valid GPS fix per bus and timestamp."""
    return movement.clean_fixes(Dataset(spark, data_dir).positions())


def vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time and speed between each bus's consecutive fixes."""
    return movement.vehicle_moves(Dataset(spark, data_dir).fixes())


def vehicle_daily_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bus's daily kilometres, tracked time and lines."""
    return movement.vehicle_daily_use(Dataset(spark, data_dir).fixes())


def line_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commercial and median speed per line, direction, day type and period of day."""
    return movement.line_speed_profile(vehicle_moves(spark, data_dir))


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion from bus speeds per grid cell and hour."""
    return movement.congestion_grid(vehicle_moves(spark, data_dir))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells that contain at least 0.1% of all reports."""
    return sketches.busy_cells(Dataset(spark, data_dir).positions())


def vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each bus's track into runs on a single line and direction."""
    return movement.vehicle_runs(Dataset(spark, data_dir).fixes())


def vehicle_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buses that were stationary for at least ten minutes while reporting."""
    return movement.vehicle_standstills(Dataset(spark, data_dir).fixes())


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each run to the fewest fixes that preserve its shape within a 100-metre tolerance."""
    return shapes.simplify_tracks(Dataset(spark, data_dir).fixes())


def infer_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the route shape of each line and direction as an ordered sequence of points."""
    return shapes.infer_line_shapes(Dataset(spark, data_dir).fixes())


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often bunching occurs between buses on the same line and direction."""
    return bunching.bus_bunching(Dataset(spark, data_dir).fixes())


def planned_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed buses with planned trips per line, direction and collected hour."""
    dataset = Dataset(spark, data_dir)
    planned_trips = comparison.count_planned_trips(
        dataset.timetable("routes", "calendar")
    )
    return comparison.compare_planned_to_observed(dataset.positions(), planned_trips)


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each bus visited each stop on its line."""
    return _stop_visits(Dataset(spark, data_dir))


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed headways and the resulting wait time at each stop."""
    dataset = Dataset(spark, data_dir)
    return adherence.observed_headways(_stop_visits(dataset), layout=dataset.layout)


def schedule_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bus's deviation from the scheduled departure time at each stop."""
    dataset = Dataset(spark, data_dir)
    timetable = dataset.timetable("routes", "stops", "calendar").stored()
    visits = adherence.stop_visits(dataset.fixes(), timetable, layout=dataset.layout)
    return adherence.schedule_deviation(visits, timetable)


def line_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of on-time departures per line, direction and date."""
    dataset = Dataset(spark, data_dir)
    timetable = dataset.timetable("routes", "stops", "calendar").stored()
    visits = adherence.stop_visits(dataset.fixes(), timetable, layout=dataset.layout)
    return adherence.line_punctuality(visits, timetable)


def off_route_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixes far from their line's planned path."""
    dataset = Dataset(spark, data_dir)
    return diversions.find_off_route_fixes(
        dataset.fixes(), dataset.timetable("routes", "stops")
    )


def match_runs_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match observed runs one-to-one with planned trips, listing cancelled and extra trips."""
    dataset = Dataset(spark, data_dir)
    timetable = dataset.timetable("routes", "stops", "calendar")
    return matching.match_runs_to_trips(
        dataset.fixes(), timetable, layout=dataset.layout
    )


def operated_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bus, actual time and delay for every stop call of every operated trip."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.empty_lake()
    timetable = dataset.timetable("routes", "stops", "calendar")
    publish_operated_timetable(lake, dataset.fixes(), timetable, dataset.layout)
    return lake.operated_timetable.read()


def operator_service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scheduled and delivered trips and kilometres per operator and day."""
    dataset = Dataset(spark, data_dir)
    timetable = dataset.timetable("routes", "stops", "calendar").stored()
    matches = matching.match_runs_to_trips(
        dataset.fixes(), timetable, layout=dataset.layout
    )
    agencies = dataset.table("gtfs_routes", "route_id string, agency_id string")
    return delivery.operator_service_delivery(matches, timetable, agencies)


def travel_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stop-to-stop travel time forecast on the last week, training on earlier weeks."""
    visits = stop_visits(spark, data_dir)
    return forecasts.travel_time_forecast(visits, Dataset(spark, data_dir).stops())


def _stop_visits(dataset: Dataset) -> DataFrame:
    timetable = dataset.timetable("routes", "stops")
    return adherence.stop_visits(dataset.fixes(), timetable, layout=dataset.layout)
