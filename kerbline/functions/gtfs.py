"""Parsers for the text fields of a GTFS timetable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    HOUR_S,
    MINUTE_S,
    OTHER_DAYS,
    SATURDAY,
    SUNDAY,
    WORKDAY,
    parse_iso_date,
)

DAY_COLUMNS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Calendar flags (Monday first) for each published day type.
DAY_TYPE_FLAGS = {
    WORKDAY: (1, 1, 1, 1, 1, 0, 0),
    SATURDAY: (0, 0, 0, 0, 0, 1, 0),
    SUNDAY: (0, 0, 0, 0, 0, 0, 1),
}

# Exclusive upper bound for service times, whose hours have at most two digits.
SERVICE_DAY_S = 100 * HOUR_S

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_SERVICE_TIME_PATTERN = r"^\d\d?:[0-5]\d:[0-5]\d\z"


def coordinate(text: Column) -> Column:
    """Parse a finite decimal number; return null for ``NaN``, decimal commas and other text."""
    number = text.try_cast("double")
    is_decimal = text.cast("string").rlike(_DECIMAL_PATTERN)
    return F.when(is_decimal & (F.abs(number) < float("inf")), number)


def gtfs_hour(text: Column) -> Column:
    """Extract the hour of day from a service time: the integer before the first colon, modulo 24.

    The rest is not validated, so ``7:xx`` returns 7. Returns null if there is no such integer.
    """
    hours = F.regexp_extract(text, r"^ *([+-]?\d+) *:", 1).try_cast("decimal(38, 0)")
    return F.pmod(hours, F.lit(24)).cast("bigint")


def service_seconds(text: Column) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` as seconds since midnight, without wrapping at 24 hours."""
    time = F.trim(text)
    hours = F.substring_index(time, ":", 1).try_cast("bigint")
    minutes = F.substring(time, -5, 2).try_cast("bigint")
    seconds = F.substring(time, -2, 2).try_cast("bigint")
    return F.when(
        time.rlike(_SERVICE_TIME_PATTERN), hours * HOUR_S + minutes * MINUTE_S + seconds
    )


def parse_gtfs_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date; return null if invalid."""
    pattern = r"^(\d{4})(\d\d)(\d\d)\z"
    return F.when(
        text.rlike(pattern), parse_iso_date(F.regexp_replace(text, pattern, "$1-$2-$3"))
    )


def service_day_type(flags: Sequence[Column]) -> Column:
    """Map a service's seven calendar flags (Monday first) to a day type by exact match."""
    week_flags = F.array(*[flag.cast("bigint") for flag in flags])
    labels = [
        F.when(week_flags == F.lit(list(pattern)).cast("array<bigint>"), label)
        for label, pattern in DAY_TYPE_FLAGS.items()
    ]
    return F.coalesce(*labels, F.lit(OTHER_DAYS))
