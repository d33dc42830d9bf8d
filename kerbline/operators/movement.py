"""Vehicle movement: GPS fixes, moves between fixes, runs, standstills and speeds.

A *fix* is one valid position of a vehicle at a given second. This bounds the number of fixes per
vehicle and day regardless of duplicate reports, and all sorting is partitioned by vehicle and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.geo import (
    haversine_m,
    is_located,
    get_map_cell,
    point_from_prefix,
)
from kerbline.functions.measures import safe_divide, speed_kmh
from kerbline.functions.rows import select_struct_fields, first_row
from kerbline.operators.summary import filter_timed_reports
from kerbline.schemas import HOUR, LINE_DIRECTION
from kerbline.scratch import materialize
from kerbline.toolkit import sequences
from kerbline.toolkit.layout import Partitioning, measure_partitioning
from kerbline.toolkit.quantiles import exact_median
from kerbline.toolkit.sequences import MergeableAggregate, max_aggregate, total

# Movement cannot be inferred between fixes further apart than this.
MAX_GAP_S = 600

# Moves above this speed are treated as GPS jumps rather than real movement.
MAX_SPEED_KMH = 120

TRACK_COLUMNS = ("prefixo", "ts_local", *LINE_DIRECTION, "lat", "lon")

_VEHICLE_KEY = ("prefixo",)
_FIX_DETAIL_COLUMNS = (*HOUR, "hr", *LINE_DIRECTION, "lat", "lon")
_SPEED_BIN_KMH = 1 / 32


def filter_valid_reports(positions: DataFrame) -> DataFrame:
    """Keep positions with a vehicle ID, valid timestamp and usable coordinates, even duplicates."""
    return filter_timed_reports(positions.filter(is_located(point_from_prefix())))


def measure_vehicle_partitioning(positions: DataFrame) -> Partitioning:
    """Determine how to partition positions, and the derived fixes and visits, by vehicle."""
    return measure_partitioning(positions, *_VEHICLE_KEY)


def clean_fixes(
    positions: DataFrame, partitioning: Partitioning | None = None
) -> DataFrame:
    """Deduplicate positions to one fix per vehicle and timestamp, keeping the earliest poll.

    If omitted, ``partitioning`` is computed with :func:`measure_vehicle_partitioning`.
    """
    partitioning = partitioning or measure_vehicle_partitioning(positions)
    return (
        partitioning.gather(filter_valid_reports(positions))
        .groupBy("prefixo", "ts_local")
        .agg(
            first_row(*_FIX_DETAIL_COLUMNS).alias("first"),
            F.count("*").alias("n_reports"),
        )
        .select(
            "prefixo",
            "ts_local",
            *select_struct_fields("first", *_FIX_DETAIL_COLUMNS),
            "n_reports",
        )
    )


def with_previous_fix(fixes: DataFrame, *columns: str) -> DataFrame:
    """Add ``second`` and the ``prev_*`` columns of the vehicle's prior fix within ``MAX_GAP_S``."""
    timed_fixes = fixes.withColumn("second", clock.to_epoch_seconds(F.col("ts_local")))
    return sequences.with_previous(
        timed_fixes, _VEHICLE_KEY, "second", MAX_GAP_S, columns
    )


def same_as_previous(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null and equal to their ``prev_*`` values."""
    return F.expr(" AND ".join(f"{name} = prev_{name}" for name in columns))


def aggregate_fix_sequences(
    lagged_fixes: DataFrame,
    continues_sequence: Column,
    aggregates: Mapping[str, MergeableAggregate],
    constant_columns: Sequence[str] = (),
    min_duration_s: int = 0,
) -> DataFrame:
    """Aggregate fix sequences from :func:`with_previous_fix`, adding time spans and ``n_fixes``."""
    aggregates = {"n_fixes": total(F.lit(1)), **aggregates}
    fix_sequences = sequences.aggregate_sequences(
        lagged_fixes,
        _VEHICLE_KEY,
        "second",
        MAX_GAP_S,
        continues_sequence,
        aggregates,
        constant_columns,
        min_duration_s,
    )
    return fix_sequences.withColumns(
        {
            "start_local": clock.from_epoch_seconds(F.col("start")),
            "end_local": clock.from_epoch_seconds(F.col("end")),
            "duration_s": F.col("end") - F.col("start"),
        }
    )


def with_move_metrics(fixes: DataFrame, *lag_columns: str) -> DataFrame:
    """Add duration, distance, speed and plausibility since the previous fix; null after a gap."""
    return (
        with_previous_fix(fixes, "lat", "lon", *lag_columns)
        .withColumn("duration_s", F.col("second") - F.col("prev_second"))
        .withColumn(
            "distance_m", haversine_m(point_from_prefix("prev_"), point_from_prefix())
        )
        .withColumn("speed_kmh", speed_kmh(F.col("distance_m"), F.col("duration_s")))
        .withColumn("plausible", F.col("speed_kmh") <= MAX_SPEED_KMH)
    )


def vehicle_moves(fixes: DataFrame) -> DataFrame:
    """Compute distance, time and speed between a vehicle's consecutive fixes and flag GPS jumps."""
    return (
        with_move_metrics(fixes)
        .filter(F.col("prev_second").isNotNull())
        .select(
            "prefixo",
            clock.from_epoch_seconds(F.col("prev_second")).alias("start_local"),
            F.col("ts_local").alias("end_local"),
            *LINE_DIRECTION,
            "lat",
            "lon",
            "duration_s",
            "distance_m",
            "speed_kmh",
            "plausible",
        )
    )


def vehicle_daily_use(fixes: DataFrame) -> DataFrame:
    """Compute distance, tracked time, line count and GPS jump count per vehicle and local date."""

    def sum_plausible(column: str) -> Column:
        return F.sum(F.when(F.col("plausible"), F.col(column)).otherwise(0))

    # A block is a local date, so grouping by it reuses the partitioning of the moves.
    return (
        with_move_metrics(fixes)
        .groupBy("prefixo", "block")
        .agg(
            F.min("ts_local").cast("date").alias("local_date"),
            F.count("*").alias("n_fixes"),
            F.min("ts_local").alias("first_local"),
            F.max("ts_local").alias("last_local"),
            F.count_distinct("cod_linha").alias("n_lines"),
            (sum_plausible("distance_m") / 1000).alias("distance_km"),
            sum_plausible("duration_s").alias("tracked_s"),
            F.count_if(~F.col("plausible")).alias("n_jumps"),
        )
        .drop("block")
    )


def vehicle_runs(fixes: DataFrame) -> DataFrame:
    """Segment each vehicle's track into continuous runs on the same line and direction.

    Fixes with a null line or direction are skipped, and GPS jumps are excluded from the distance.
    """
    same_line_direction = same_as_previous(*LINE_DIRECTION)
    move_distance_m = F.when(
        same_line_direction & F.col("plausible"), F.col("distance_m")
    ).otherwise(0.0)
    lagged_fixes = with_move_metrics(
        fixes.dropna(subset=list(LINE_DIRECTION)), *LINE_DIRECTION
    )
    runs = aggregate_fix_sequences(
        lagged_fixes,
        same_line_direction,
        {"distance_m": total(move_distance_m)},
        LINE_DIRECTION,
    )
    time_columns = ("start_local", "end_local")
    return runs.select(
        "prefixo", *time_columns, *LINE_DIRECTION, "n_fixes", "duration_s", "distance_m"
    )


def run_fixes(fixes: DataFrame) -> DataFrame:
    """Return the fixes that belong to a run, with the run's start time as ``run_start``."""
    lagged_fixes = with_previous_fix(
        fixes.dropna(subset=list(LINE_DIRECTION)), *LINE_DIRECTION
    )
    same_line_direction = same_as_previous(*LINE_DIRECTION)
    return sequences.with_sequence_start(
        lagged_fixes, _VEHICLE_KEY, "second", same_line_direction
    ).select(
        *fixes.columns, clock.from_epoch_seconds(F.col("start")).alias("run_start")
    )


def vehicle_standstills(
    fixes: DataFrame, max_move_m: float = 50, min_duration_s: int = 600
) -> DataFrame:
    """Find periods when a vehicle kept reporting but no single move exceeded ``max_move_m``."""
    location_columns = ("cod_linha", "lat", "lon")
    aggregates = {"last_fix": max_aggregate(F.struct("second", *location_columns))}
    is_stationary = F.col("distance_m") <= max_move_m
    return aggregate_fix_sequences(
        with_move_metrics(fixes),
        is_stationary,
        aggregates,
        min_duration_s=min_duration_s,
    ).select(
        "prefixo",
        "start_local",
        "end_local",
        "duration_s",
        (F.col("n_fixes") - 1).alias("n_moves"),
        *select_struct_fields("last_fix", *location_columns),
    )


def line_speed_profile(moves: DataFrame) -> DataFrame:
    """Compute commercial and median speed per line, direction, day type and period of day."""
    keys = [*LINE_DIRECTION, "tipo_dia", "periodo_dia"]
    valid_moves = materialize(
        moves.filter("plausible")
        .dropna(subset=list(LINE_DIRECTION))
        .withColumn("tipo_dia", clock.day_type(F.col("end_local")))
        .withColumn("periodo_dia", clock.day_period(F.hour("end_local")))
        .select(*keys, "distance_m", "duration_s", "speed_kmh")
    )
    totals = valid_moves.groupBy(*keys).agg(
        F.count("*").alias("n_moves"),
        (F.sum("distance_m") / 1000).alias("distance_km"),
        speed_kmh(F.sum("distance_m"), F.sum("duration_s")).alias("speed_kmh"),
    )
    medians = exact_median(valid_moves, keys, "speed_kmh", _SPEED_BIN_KMH)
    return totals.join(medians.withColumnRenamed("median", "median_kmh"), keys)


def congestion_grid(moves: DataFrame) -> DataFrame:
    """Compute speed per grid cell and hour of day, and its ratio to the cell's overall speed."""
    cell_columns = get_map_cell(point_from_prefix())
    cell_window = Window.partitionBy(*cell_columns)
    hourly_kmh = speed_kmh(F.col("metres"), F.col("seconds"))
    overall_kmh = speed_kmh(
        F.sum("metres").over(cell_window), F.sum("seconds").over(cell_window)
    )
    return (
        moves.filter("plausible")
        .withColumns({**cell_columns, "local_hour": F.hour("end_local").cast("bigint")})
        .groupBy(*cell_columns, "local_hour")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("prefixo").alias("n_vehicles"),
            F.sum("distance_m").alias("metres"),
            F.sum("duration_s").alias("seconds"),
        )
        .withColumns(
            {
                "speed_kmh": hourly_kmh,
                "speed_ratio": safe_divide(hourly_kmh, overall_kmh),
            }
        )
        .drop("metres", "seconds")
    )
