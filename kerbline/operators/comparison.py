"""Compare telemetry with the timetable by line and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import day_type
from kerbline.functions.measures import headway_minutes, safe_divide
from kerbline.operators import planning
from kerbline.operators.fleet import count_hourly_fleet, filter_valid_dates
from kerbline.operators.timetable import Timetable, to_reported_direction
from kerbline.schemas import HOUR, LINE_DIRECTION
from kerbline.scratch import materialize

PLANNED_TRIPS_COLUMN = "qtd_viagens_planejadas"


def reconcile_lines(positions: DataFrame, timetable: Timetable) -> DataFrame:
    """Return every line code with its match status and its telemetry and timetable counts."""
    telemetry_counts = (
        positions.filter(F.col("cod_linha").isNotNull())
        .groupBy("cod_linha", "prefixo", "dt")
        .count()
        .groupBy("cod_linha")
        .agg(
            F.count_distinct("prefixo").alias("n_vehicles"),
            F.sum("count").alias("n_records"),
            F.count_distinct("dt").alias("n_days"),
        )
    )
    route_codes = timetable.routes.select(
        "route_id", F.col("route_short_name").alias("cod_linha")
    )
    # Use a union instead of an outer join, where Spark could not split a skewed route's trips.
    timetable_counts = (
        timetable.trips.select("route_id", "trip_id")
        .join(timetable.route_lines, "route_id")
        .unionByName(
            route_codes.filter(F.col("cod_linha").isNotNull()), allowMissingColumns=True
        )
        .groupBy("cod_linha")
        .agg(
            F.count_distinct("route_id").alias("n_routes"),
            F.count_distinct("trip_id").alias("n_trips"),
        )
    )
    status = (
        F.when(F.isnull("n_routes"), "telemetry_only")
        .when(F.isnull("n_records"), "timetable_only")
        .otherwise("both")
    )
    count_columns = ["n_routes", "n_trips", "n_vehicles", "n_records", "n_days"]
    lines = timetable_counts.join(telemetry_counts, "cod_linha", "full")
    return lines.select("cod_linha", status.alias("status"), *count_columns).fillna(
        0, count_columns
    )


def count_planned_trips(timetable: Timetable) -> DataFrame:
    """Count planned trips per line, direction, day type and hour, keyed to match telemetry."""
    feed = timetable.as_in_files()
    trip_departures = planning.attach_departure(feed.trips, feed.stop_times)
    return (
        planning.planned_service(trip_departures, feed.calendar, feed.routes)
        .groupBy(
            F.col("route_short_name").alias("cod_linha"),
            to_reported_direction(F.col("direction_id")).alias("sentido"),
            "tipo_dia",
            F.format_string("%02d", "hh").alias("hh"),
        )
        .agg(F.sum(PLANNED_TRIPS_COLUMN).alias(PLANNED_TRIPS_COLUMN))
        .dropna()
    )


def compare_planned_to_observed(
    positions: DataFrame, planned_trips: DataFrame
) -> DataFrame:
    """Compare the observed fleet with the output of :func:`count_planned_trips` for each hour.

    Hours with no collected telemetry are excluded, since their actual service is unknown.
    """
    hourly_fleet = filter_valid_dates(count_hourly_fleet(positions, *LINE_DIRECTION))
    hourly_fleet = materialize(
        hourly_fleet.filter(F.col("hh").rlike(r"^(?:[01]\d|2[0-3])\z"))
    )
    hours = hourly_fleet.select(
        *HOUR, day_type(F.col("date")).alias("tipo_dia")
    ).distinct()
    fleet = F.col("frota_ativa")
    planned = F.col(PLANNED_TRIPS_COLUMN)
    status = (
        F.when(planned == 0, "unplanned")
        .when(fleet == 0, "unserved")
        .otherwise("served")
    )
    return (
        hourly_fleet.dropna(subset=list(LINE_DIRECTION))
        .join(
            hours.join(planned_trips, ["tipo_dia", "hh"]),
            [*HOUR, *LINE_DIRECTION],
            "full",
        )
        .fillna({"frota_ativa": 0, PLANNED_TRIPS_COLUMN: 0})
        .select(
            *HOUR,
            *LINE_DIRECTION,
            fleet,
            planned,
            headway_minutes(planned).alias("headway_medio_min"),
            safe_divide(fleet, planned).alias("veiculos_por_viagem"),
            status.alias("status"),
        )
    )
