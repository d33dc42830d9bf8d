"""Data quality checks for telemetry and timetables, and row count audits for the load stages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import derive_partition_keys
from kerbline.functions.geo import is_located, point_from_prefix
from kerbline.functions.gtfs import service_seconds
from kerbline.operators import dimensions, planning
from kerbline.operators.documents import triage
from kerbline.operators.summary import with_local_time
from kerbline.operators.timetable import Timetable
from kerbline.toolkit.joins import prepare_for_skew_join


def telemetry_quality(positions: DataFrame) -> DataFrame:
    """Count reports failing each check per collection day and line. A row can fail several."""
    event_partition = derive_partition_keys(F.col("ts_local"))
    partition_mismatch = (event_partition["dt"] != F.col("dt")) | (
        event_partition["hh"] != F.col("hh")
    )
    has_report_key = F.col("prefixo").isNotNull() & F.col("ts_local").isNotNull()
    duplicate_count = F.count_if(has_report_key) - F.count_distinct(
        "prefixo", "ts_local"
    )
    return (
        with_local_time(positions)
        .groupBy("dt", "cod_linha")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("prefixo")).alias("n_no_vehicle"),
            F.count_if(F.isnull("ts_local")).alias("n_no_time"),
            F.count_if(~is_located(point_from_prefix())).alias("n_bad_coordinates"),
            F.count_if(partition_mismatch).alias("n_off_hour"),
            duplicate_count.alias("n_repeats"),
        )
    )


def row_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """Count the input rows and the rows that satisfy ``predicate``."""
    return df.agg(
        F.count("*").alias("rows_read"), F.count_if(predicate).alias("rows_kept")
    )


def stage_row_audit(
    documents: DataFrame, positions: DataFrame, timetable: Timetable
) -> DataFrame:
    """Count the rows read, kept and dropped at each load stage."""
    stops = dimensions.coerce_coordinates(timetable.stops)
    feed = timetable.as_in_files()
    departing_trips = planning.attach_departure(feed.trips, feed.stop_times)
    trips = planning.attach_day_type(departing_trips, feed.calendar)
    stages = {
        "snapshots": row_audit(triage(documents), F.col("status") == "ok"),
        "positions": row_audit(positions, F.lit(True)),
        "stops": row_audit(stops, dimensions.has_location(stops)),
        "coordinates": dimensions.drop_unlocated_stops(stops).agg(
            F.count("*").alias("rows_read"),
            F.count_distinct(*dimensions.COORDINATE_COLUMNS).alias("rows_kept"),
        ),
        "trips": row_audit(trips, F.col("hh").isNotNull()),
    }
    audits = [
        audit.select(F.lit(name).alias("stage"), "*") for name, audit in stages.items()
    ]
    rows_dropped = F.col("rows_read") - F.col("rows_kept")
    return reduce(DataFrame.unionByName, audits).withColumn(
        "rows_dropped", rows_dropped
    )


def timetable_integrity(timetable: Timetable) -> DataFrame:
    """Count integrity violations per table, rule and ID. A valid timetable returns no rows."""
    routes = _count_rows_per_id(timetable.routes, "route_id")
    services = _count_rows_per_id(timetable.calendar, "service_id")
    numeric_stops = dimensions.coerce_coordinates(timetable.stops)
    stops = _count_rows_per_id(
        numeric_stops,
        "stop_id",
        no_location=F.count_if(~dimensions.has_location(numeric_stops)),
    )

    trips = _with_reference_match(timetable.trips, timetable.routes, "route_id")
    trips = _with_reference_match(trips, timetable.calendar, "service_id")
    trips = _count_rows_per_id(
        _with_reference_match(trips, timetable.stop_times, "trip_id"),
        "trip_id",
        unknown_route=F.count_if(F.isnull("known_route_id")),
        unknown_service=F.count_if(F.isnull("known_service_id")),
        no_stop_times=F.count_if(F.isnull("known_trip_id")),
    )

    has_id = F.col("record_id").isNotNull()
    row_count = F.col("rows")
    null_id_rule = {"null_id": F.when(~has_id, row_count)}
    id_rules = {
        **null_id_rule,
        "repeated_id": F.when(has_id & (row_count > 1), row_count),
    }
    violations = [
        _unpivot_violations("gtfs_routes", routes, id_rules),
        _unpivot_violations("gtfs_calendar", services, id_rules),
        _unpivot_violations("gtfs_stops", stops, id_rules),
        _unpivot_violations("gtfs_trips", trips, id_rules),
        _unpivot_violations(
            "gtfs_stop_times", _count_stop_time_violations(timetable), null_id_rule
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def _count_stop_time_violations(timetable: Timetable) -> DataFrame:
    time = F.col("departure_time")
    row_count = F.col("rows")
    is_duplicate = (
        F.col("trip_id").isNotNull()
        & F.col("stop_sequence").isNotNull()
        & (row_count > 1)
    )
    counts_per_trip = (
        _with_reference_match(timetable.stop_times, timetable.stops, "stop_id")
        .groupBy("trip_id", "stop_sequence")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("known_stop_id")).alias("unknown_stop"),
            F.count_if(time.isNotNull() & service_seconds(time).isNull()).alias(
                "bad_time"
            ),
        )
        .groupBy("trip_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("rows", "unknown_stop", "bad_time")],
            F.sum(F.when(is_duplicate, row_count)).alias("repeated_sequence"),
        )
    )
    return (
        _with_reference_match(counts_per_trip, timetable.trips, "trip_id")
        .withColumn("unknown_trip", F.when(F.isnull("known_trip_id"), row_count))
        .drop("known_trip_id")
        .withColumnRenamed("trip_id", "record_id")
    )


def _with_reference_match(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Add ``known_{key}``, which is null where ``reference`` has no row with the same key."""
    reference_keys = (
        reference.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
    )
    return df.join(prepare_for_skew_join(reference_keys), key, "left")


def _count_rows_per_id(
    table: DataFrame, key: str, **violation_counts: Column
) -> DataFrame:
    counts = [count.alias(rule) for rule, count in violation_counts.items()]
    return table.groupBy(F.col(key).alias("record_id")).agg(
        F.count("*").alias("rows"), *counts
    )


def _unpivot_violations(
    source: str, counts_per_id: DataFrame, id_rules: Mapping[str, Column]
) -> DataFrame:
    """Unpivot the per-rule count columns into one row per ID and violated rule."""
    return (
        counts_per_id.withColumns(dict(id_rules))
        .drop("rows")
        .unpivot("record_id", None, "rule", "n_rows")
        .filter(F.col("n_rows") > 0)
        .select(F.lit(source).alias("source_table"), "rule", "record_id", "n_rows")
    )
