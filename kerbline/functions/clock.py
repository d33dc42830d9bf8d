"""Date and time parsing, conversion and formatting.

Timestamps are wall-clock values without a time zone (``timestamp_ntz``). This module avoids
Spark's ``date_format``, ``date_trunc`` and ``unix_timestamp``, which convert through the session
time zone and shift values that fall in a daylight saving transition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time is a fixed offset from UTC; daylight saving time never applies.
UTC_OFFSET_HOURS = -3

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

# Labels used in published tables: weekdays (Sunday first), day types and periods with hour ranges.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")
WORKDAY = "Dia útil"
SATURDAY = "Sábado"
SUNDAY = "Domingo"
OTHER_DAYS, UNKNOWN_DAY = "Outro", "Desconhecido"
OVERNIGHT_PERIOD = "Madrugada"
PERIOD_HOURS = {"Manhã": (5, 11), "Tarde": (12, 17), "Noite": (18, 23)}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def position_time(text: Column, strict: bool = False) -> Column:
    """Read a tracker's UTC time, written like ``2025-01-31T23:59:59Z``.

    Any other text gives null, or fails the job if ``strict`` is set. Null stays null either way.
    """
    well_formed = text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}Z\z")
    parsed = F.when(well_formed, F.substring(text, 1, 19).try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable position time: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def utc_to_local(utc: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Convert a UTC timestamp to local time."""
    return utc + F.expr(f"INTERVAL {offset_hours:d} HOURS")


def instant_to_local(instant: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Convert an instant, such as a file's modification time, to local time."""
    utc = F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)
    return utc_to_local(utc, offset_hours)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def to_epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00, without any time zone conversion."""
    return (time - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in exact decimal seconds."""
    return (end - start).cast("decimal(18, 6)")


def minute_label(time: Column) -> Column:
    """Format the time of day as ``HH:mm``."""
    hour, minute = (
        F.lpad(part(time).cast("string"), 2, "0") for part in (F.hour, F.minute)
    )
    return F.concat(hour, F.lit(":"), minute)


def derive_partition_keys(time: Column) -> dict[str, Column]:
    """Derive the hourly partition keys: ``dt`` as ``yyyy-MM-dd`` and ``hh`` as two digits."""
    return {
        "dt": time.cast("date").cast("string"),
        "hh": F.lpad(F.hour(time).cast("string"), 2, "0"),
    }


def collection_stamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, as used in snapshot file names."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")


def stamp_time(stamp: Column) -> Column:
    """Parse a timestamp formatted by :func:`collection_stamp`; return null if invalid."""
    pattern = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
    iso_timestamp = F.regexp_replace(stamp, pattern, "$1-$2-$3T$4:$5:$6Z")
    return F.when(stamp.rlike(pattern), position_time(iso_timestamp))


def parse_poll_time(dt: Column, hh: Column, feed_time: Column) -> Column:
    """Combine the partition date with the feed's ``HH:mm``; return null if the hours differ."""
    time = position_time(F.concat(dt, F.lit("T"), feed_time, F.lit(":00Z")))
    return F.when(F.substring(feed_time, 1, 2) == hh, time)


def weekday_number(time: Column) -> Column:
    """Return the weekday number as a string, from ``0`` (Sunday) to ``6``."""
    return (F.dayofweek(time) - 1).cast("string")


def weekday_name(time: Column) -> Column:
    """Return the weekday name of a timestamp or date."""
    names = [F.lit(name) for name in WEEKDAY_NAMES]
    return F.coalesce(F.elt(F.dayofweek(time), *names), F.lit(UNKNOWN_DAY))


def day_type(time: Column) -> Column:
    """Classify a timestamp or date as a workday, Saturday or Sunday."""
    types = [F.lit(label) for label in (SUNDAY, *[WORKDAY] * 5, SATURDAY)]
    return F.coalesce(F.elt(F.dayofweek(time), *types), F.lit(UNKNOWN_DAY))


def day_period(hour: Column) -> Column:
    """Map a numeric or string hour to its period of day. Invalid hours default to overnight."""
    parsed_hour = hour.try_cast("int")
    periods = [
        F.when(parsed_hour.between(*bounds), name)
        for name, bounds in PERIOD_HOURS.items()
    ]
    return F.coalesce(*periods, F.lit(OVERNIGHT_PERIOD))
