"""Predict the next arrival at each stop from vehicle positions and the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.operators.dimensions import get_stop_points
from kerbline.operators.schedule import stop_patterns
from kerbline.operators.timetable import Timetable
from kerbline.schemas import LINE_DIRECTION
from kerbline.toolkit import grid
from kerbline.toolkit.nearest import nearest_site


def get_main_pattern_stop_times(timetable: Timetable) -> DataFrame:
    """Return one trip's stop times per line and direction, dropping any without a time or location.

    Uses the first trip of the most common stop pattern, breaking ties by the lowest trip id.
    """
    main_trip_id = F.min(F.struct(-F.col("n_trips"), "trip_id"))["trip_id"]
    trips = (
        timetable.with_line(stop_patterns(timetable))
        .groupBy(*LINE_DIRECTION)
        .agg(main_trip_id.alias("trip_id"))
    )
    return (
        timetable.calls.join(trips, "trip_id")
        .join(grid.as_sites(get_stop_points(timetable.stops)), "stop_id")
        .select(
            *LINE_DIRECTION, "call_no", "departure_s", "stop_id", "site_lat", "site_lon"
        )
        .dropna()
    )


def predict_next_arrivals(
    buses: DataFrame,
    stop_times: DataFrame,
    now_s: int | None,
    max_age_s: int = 600,
    max_m: float = 1_000,
) -> DataFrame:
    """Return the next arrival and the number of approaching buses per stop, line and direction.

    Each bus that reported within ``max_age_s`` of ``now_s`` (epoch seconds) is snapped to its
    line's nearest stop in ``stop_times`` within ``max_m``. Arrivals at later stops are estimated
    from the scheduled travel time.
    """
    reported_s = clock.to_epoch_seconds(F.col("ts_local"))
    active_buses = buses.filter(F.abs(reported_s - now_s) <= max_age_s)
    sites = stop_times.withColumn("at", F.struct("call_no", "departure_s"))
    next_arrival = F.min(F.struct("expected_s", "prefixo"))
    return (
        nearest_site(active_buses, sites, "at", max_m, on=LINE_DIRECTION)
        .join(stop_times, list(LINE_DIRECTION))
        .withColumn(
            "expected_s", reported_s + F.col("departure_s") - F.col("at.departure_s")
        )
        .filter(
            (F.col("call_no") > F.col("at.call_no")) & (F.col("expected_s") >= now_s)
        )
        .groupBy("stop_id", *LINE_DIRECTION)
        .agg(
            clock.from_epoch_seconds(next_arrival["expected_s"]).alias(
                "expected_local"
            ),
            next_arrival["prefixo"].alias("prefixo"),
            F.count_distinct("prefixo").alias("n_buses"),
        )
    )
