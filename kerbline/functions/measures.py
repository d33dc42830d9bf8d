"""Metric calculations for the published indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE_S, to_epoch_seconds


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision; return null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def records_per_vehicle(record_count: Column, vehicle_count: Column) -> Column:
    """Compute telemetry records per vehicle; return null if no vehicle was identified."""
    return safe_divide(record_count, vehicle_count)


def operating_minutes(first: Column, last: Column) -> Column:
    """Count the minute boundaries between two timestamps: 10:00:59 to 10:01:00 returns 1."""
    return F.floor(to_epoch_seconds(last) / MINUTE_S) - F.floor(
        to_epoch_seconds(first) / MINUTE_S
    )


def headway_minutes(trips_per_hour: Column) -> Column:
    """Estimate the minutes between departures, assuming evenly spaced trips within the hour."""
    return safe_divide(F.lit(60), trips_per_hour)


def speed_kmh(metres: Column, seconds: Column) -> Column:
    """Compute speed in kilometres per hour from a distance and a duration."""
    return safe_divide(3.6 * metres, seconds)
