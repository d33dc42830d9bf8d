"""The cleaned timetable used by all schedule and network analysis.

A *call* is one trip at one position in its stop sequence. Deduplication is deterministic, so the
result does not depend on input order or on the number of duplicates.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.gtfs import DAY_COLUMNS, parse_gtfs_date, service_seconds
from kerbline.functions.rows import select_struct_fields, first_row
from kerbline.scratch import IterationStore, materialize
from kerbline.toolkit import sequences
from kerbline.toolkit.frames import find_large_groups, empty_strings_to_null
from kerbline.toolkit.joins import prepare_for_skew_join
from kerbline.toolkit.layout import Partitioning, measure_partitioning
from kerbline.toolkit.sequences import (
    MergeableAggregate,
    max_aggregate,
    min_aggregate,
    total,
)

TRIP_DETAIL_COLUMNS = ("route_id", "service_id", "direction_id")


@dataclass(frozen=True)
class Timetable:
    """The five GTFS tables and the derived views shared across analyses."""

    routes: DataFrame
    stops: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    calendar: DataFrame

    def as_in_files(self) -> Timetable:
        """Convert empty strings to null, matching how the tables are read from CSV."""
        return Timetable(
            *[empty_strings_to_null(getattr(self, f.name)) for f in fields(self)]
        )

    def on(self, date: datetime.date) -> Timetable:
        """Filter the timetable to trips whose service is active on ``date``."""
        active_services = self.service_periods.filter(
            runs_on(F.lit(date.isoformat()).cast("date"))
        )
        return replace(
            self,
            trips=self.distinct_trips.join(active_services, "service_id", "left_semi"),
        )

    def stored(self) -> Timetable:
        """Return an equivalent timetable that materializes ``listed_calls`` once for reuse."""
        return _StoredTimetable(*[getattr(self, f.name) for f in fields(self)])

    @cached_property
    def distinct_trips(self) -> DataFrame:
        """Trips deduplicated by ``trip_id``, keeping the smallest (route, service, direction)."""
        return _deduplicate_trips(self.trips)

    @cached_property
    def usable_stop_times(self) -> DataFrame:
        """The stop times with non-null ``trip_id``, ``stop_id`` and ``stop_sequence``."""
        return self.stop_times.dropna(subset=["trip_id", "stop_id", "stop_sequence"])

    @cached_property
    def layout(self) -> Partitioning:
        """The partitioning used for stop times and calls."""
        return measure_partitioning(self.stop_times, "trip_id")

    @cached_property
    def listed_calls(self) -> DataFrame:
        """The calls before numbering, with the feed's departure time as ``listed_s``.

        Deduplication keeps the earliest parseable time, breaking ties by smallest ``stop_id``.
        """
        listed_s = service_seconds(F.col("departure_time"))
        return (
            self.layout.gather(self.usable_stop_times.withColumn("listed_s", listed_s))
            .groupBy("trip_id", "stop_sequence")
            .agg(first_row("listed_s", "stop_id").alias("first"))
            .select(
                "trip_id",
                "stop_sequence",
                *select_struct_fields("first", "listed_s", "stop_id"),
            )
            # Use a sort-merge join: both sides grow with the timetable and may not fit in memory.
            .join(self._trips_for_calls().hint("merge"), "trip_id")
        )

    def _trips_for_calls(self) -> DataFrame:
        """Deduplicate trips in bounded-size partitions, co-partitioned with calls if they fit."""
        trips = self.trips.dropna(subset=["trip_id"])
        trip_partitioning = measure_partitioning(trips, "trip_id")
        if (
            trip_partitioning.keys
            and self.layout.keys
            and trip_partitioning.tasks <= self.layout.tasks
        ):
            return _deduplicate_trips(self.layout.gather(trips))
        return prepare_for_skew_join(
            _deduplicate_trips(trip_partitioning.gather(trips))
        )

    @property
    def calls_by_trip(self) -> DataFrame:
        """The ``listed_calls``, partitioned for per-trip operations."""
        return self.listed_calls

    @cached_property
    def calls(self) -> DataFrame:
        """The calls with a 1-based ``call_no``, and ``departure_s`` in seconds since midnight.

        Missing times are interpolated by call number between the nearest listed times.
        """
        call_no = F.col("call_no")
        listed_s = F.col("listed_s")
        timepoint = F.when(
            listed_s.isNotNull(), F.struct(call_no.alias("no"), listed_s.alias("s"))
        )
        before, after = F.col("before"), F.col("after")
        scaled_duration = (after["s"] - before["s"]) * (call_no - before["no"])
        interpolated_s = before["s"] + F.floor(
            scaled_duration / (after["no"] - before["no"])
        )

        calls = self.along_trips(self.calls_by_trip, {"n_before": total(F.lit(1))})
        calls = calls.withColumn("call_no", F.coalesce("n_before", F.lit(0)) + 1)
        calls = self.along_trips(calls, {"before": max_aggregate(timepoint)})
        calls = self.along_trips(
            calls, {"after": min_aggregate(timepoint)}, backwards=True
        )
        return calls.select(
            "trip_id",
            "call_no",
            "stop_sequence",
            "stop_id",
            *TRIP_DETAIL_COLUMNS,
            F.coalesce(listed_s, interpolated_s).alias("departure_s"),
            (listed_s.isNull() & interpolated_s.isNotNull()).alias("interpolated"),
        )

    @cached_property
    def route_lines(self) -> DataFrame:
        """The distinct mappings from GTFS ``route_id`` to telemetry ``cod_linha``."""
        mapping = self.routes.select(
            "route_id", F.col("route_short_name").alias("cod_linha")
        )
        return mapping.dropna().distinct()

    @cached_property
    def service_periods(self) -> DataFrame:
        """The valid calendar rows, in the schema that :func:`runs_on` expects."""
        weekdays = F.array(*[F.col(day).eqNullSafe(1) for day in DAY_COLUMNS])
        periods = self.calendar.select(
            "service_id",
            parse_gtfs_date(F.col("start_date")).alias("first_date"),
            parse_gtfs_date(F.col("end_date")).alias("last_date"),
            weekdays.alias("weekdays"),
        )
        return periods.filter(
            "service_id IS NOT NULL AND first_date <= last_date"
        ).distinct()

    @cached_property
    def service_dates(self) -> DataFrame:
        """One row for each ``service_id`` and ``service_date`` on which it runs."""
        dates = F.explode(
            F.sequence(F.unix_date("first_date"), F.unix_date("last_date"))
        )
        return (
            self.service_periods.withColumn("day", dates)
            .withColumn("service_date", F.date_from_unix_date("day"))
            .filter(runs_on(F.col("service_date")))
            .select("service_id", "service_date")
            .distinct()
        )

    @cached_property
    def has_short_trips(self) -> bool:
        """Whether every trip fits easily in a task. The sequence range check usually suffices."""
        min_seq, max_seq = self.stop_times.agg(
            F.min("stop_sequence"), F.max("stop_sequence")
        ).first()
        if min_seq is None or max_seq - min_seq < sequences.BLOCK:
            return True
        return (
            find_large_groups(self.usable_stop_times, ["trip_id"], sequences.BLOCK)
            is None
        )

    def along_trips(
        self,
        calls: DataFrame,
        aggregates: Mapping[str, MergeableAggregate],
        backwards: bool = False,
    ) -> DataFrame:
        """Add running aggregates over each trip's earlier calls, or later ones if ``backwards``."""
        if not self.has_short_trips:
            calls = materialize(calls)
        return sequences.with_running_aggregates(
            calls,
            ["trip_id"],
            "stop_sequence",
            aggregates,
            backwards,
            self.has_short_trips,
        )

    def with_line(self, df: DataFrame) -> DataFrame:
        """Map ``route_id`` and ``direction_id`` to ``cod_linha`` and ``sentido``."""
        with_direction = df.withColumn(
            "sentido", to_reported_direction(F.col("direction_id"))
        )
        return with_direction.join(self.route_lines, "route_id")


class _StoredTimetable(Timetable):
    def stored(self) -> Timetable:
        return self

    @cached_property
    def listed_calls(self) -> DataFrame:
        return IterationStore(self.trips.sparkSession, "calls").save(
            super().listed_calls
        )

    @property
    def calls_by_trip(self) -> DataFrame:
        return self.layout.gather(self.listed_calls)


def to_reported_direction(direction_id: Column) -> Column:
    """Convert a GTFS direction, 0 or 1, to the 1 or 2 that buses report."""
    return F.try_add(direction_id, F.lit(1))


def runs_on(date: Column) -> Column:
    """Test whether a row of ``Timetable.service_periods`` covers a date."""
    in_period = date.between(F.col("first_date"), F.col("last_date"))
    return in_period & F.get("weekdays", F.weekday(date))


def _deduplicate_trips(trips: DataFrame) -> DataFrame:
    deduplicated = trips.groupBy("trip_id").agg(
        first_row(*TRIP_DETAIL_COLUMNS).alias("first")
    )
    return deduplicated.select(
        "trip_id", *select_struct_fields("first", *TRIP_DETAIL_COLUMNS)
    )
