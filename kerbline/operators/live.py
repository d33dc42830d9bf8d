"""Transformations for computing the live tables incrementally.

Each table has a *tally*: a partial aggregate of one batch of positions that retains everything the
result needs. Tallies from any batches can be merged in any order and finalized into exact results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.rows import first_row
from kerbline.operators.documents import extract_positions, snapshot_catalog
from kerbline.operators.movement import filter_valid_reports
from kerbline.operators.summary import filter_timed_reports
from kerbline.schemas import LINE_DIRECTION
from kerbline.toolkit import grid
from kerbline.toolkit.sequences import max_aggregate, with_running_aggregates

WINDOW_S = 15 * clock.MINUTE_S
SLIDE_S = 3 * clock.MINUTE_S
SESSION_GAP_S = 600
TERMINAL_RADIUS_M = 150


def vehicle_state(positions: DataFrame) -> DataFrame:
    """Return each vehicle's latest valid report and valid report count. Supports streaming."""
    return _latest_reports(filter_valid_reports(positions))


def vehicle_state_with_snapshot_time(documents: DataFrame) -> DataFrame:
    """Return vehicle state plus a row with a null vehicle ID and the latest snapshot time."""
    snapshot_times = snapshot_catalog(documents).select(
        F.col("collected_at").alias("ts_local")
    )
    reports = filter_valid_reports(extract_positions(documents))
    return _latest_reports(
        reports.unionByName(snapshot_times, allowMissingColumns=True)
    )


def distinct_reports(positions: DataFrame) -> DataFrame:
    """Deduplicate valid reports by vehicle, timestamp and coordinates."""
    return (
        filter_valid_reports(positions)
        .select("prefixo", "ts_local", "lat", "lon")
        .distinct()
    )


def slide_tally(positions: DataFrame) -> DataFrame:
    """Count reports per vehicle, line and window slide interval (``slide``)."""
    slide_start = F.floor(clock.to_epoch_seconds(F.col("ts_local")) / SLIDE_S) * SLIDE_S
    return (
        filter_timed_reports(positions.filter(F.col("cod_linha").isNotNull()))
        .groupBy(
            clock.from_epoch_seconds(slide_start).alias("slide"), "cod_linha", "prefixo"
        )
        .agg(F.count("*").alias("n_reports"))
    )


def with_windows(tally: DataFrame) -> DataFrame:
    """Explode each slide tally row into one row per covering window, adding ``window_start``."""
    window_starts = [
        F.expr(f"slide - INTERVAL {offset_s} SECONDS")
        for offset_s in range(0, WINDOW_S, SLIDE_S)
    ]
    return tally.withColumn("window_start", F.explode(F.array(*window_starts)))


def sliding_fleet(windowed_tally: DataFrame) -> DataFrame:
    """Count distinct vehicles and total records per line and sliding window."""
    window_end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW_S} SECONDS")
    return windowed_tally.groupBy(
        "window_start", window_end.alias("window_end"), "cod_linha"
    ).agg(
        F.count_distinct("prefixo").alias("frota_ativa"),
        F.sum("n_reports").alias("qtd_registros"),
    )


def terminal_tally(positions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Count reports near each terminal per vehicle, line and 15-minute tumbling window."""
    window_start = (
        F.floor(clock.to_epoch_seconds(F.col("ts_local")) / WINDOW_S) * WINDOW_S
    )
    return (
        grid.join_within_radius(
            filter_valid_reports(positions), grid.as_sites(terminals), TERMINAL_RADIUS_M
        )
        .withColumn("window_start", clock.from_epoch_seconds(window_start))
        .groupBy("stop_id", "window_start", "prefixo", "cod_linha")
        .agg(F.count("*").alias("n_reports"))
    )


def terminal_traffic(tally: DataFrame) -> DataFrame:
    """Count vehicles, lines and reports per terminal and 15-minute tumbling window."""
    return tally.groupBy("stop_id", "window_start").agg(
        F.count_distinct("prefixo").alias("n_vehicles"),
        F.count_distinct("cod_linha").alias("n_lines"),
        F.sum("n_reports").alias("n_reports"),
    )


def session_tally(positions: DataFrame) -> DataFrame:
    """Sessionize each vehicle's reports, splitting sessions at hour boundaries."""
    grouped_reports = filter_timed_reports(positions).groupBy(
        "prefixo", F.col("ts_local").alias("start_local")
    )
    report_counts = grouped_reports.agg(F.count("*").alias("n_reports"))
    return merge_hourly_sessions(
        report_counts.withColumn("end_local", F.col("start_local"))
    )


def merge_hourly_sessions(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions within each vehicle and hour.

    Sessions are merged if they overlap or are less than ``SESSION_GAP_S`` apart.
    """
    preceding_window = (
        Window.partitionBy("prefixo", "hour")
        .orderBy("start_local", "end_local")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_s = (F.col("start_local") - F.max("end_local").over(preceding_window)).cast(
        "bigint"
    )
    running_window = Window.partitionBy("prefixo", "hour").orderBy(
        "start_local", "end_local"
    )
    return (
        pieces.withColumn(
            "hour", F.floor(clock.to_epoch_seconds(F.col("start_local")) / clock.HOUR_S)
        )
        .withColumn("opens", ~(gap_s < SESSION_GAP_S).eqNullSafe(True))
        .withColumn("session", F.count_if("opens").over(running_window))
        .groupBy("prefixo", "hour", "session")
        .agg(
            F.min("start_local").alias("start_local"),
            F.max("end_local").alias("end_local"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("hour", "session")
    )


def vehicle_sessions(hourly_sessions: DataFrame) -> DataFrame:
    """Merge sessions across hour boundaries and compute the inactivity gap before each."""
    start, end = (
        clock.to_epoch_seconds(F.col(name)) for name in ("start_local", "end_local")
    )
    partial_sessions = hourly_sessions.withColumn("second", start)
    partial_sessions = with_running_aggregates(
        partial_sessions, ["prefixo"], "second", {"previous_end": max_aggregate(end)}
    )
    gap_s = F.col("second") - F.col("previous_end")
    session_start = F.when(
        ~(gap_s < SESSION_GAP_S).eqNullSafe(True),
        F.struct("start_local", gap_s.alias("silence_before_s")),
    )
    return (
        with_running_aggregates(
            partial_sessions,
            ["prefixo"],
            "second",
            {"opened": max_aggregate(session_start)},
        )
        .groupBy("prefixo", F.coalesce(session_start, F.col("opened")).alias("session"))
        .agg(
            F.max("end_local").alias("end_local"), F.sum("n_reports").alias("n_reports")
        )
        .select(
            "prefixo",
            "session.start_local",
            "end_local",
            "n_reports",
            "session.silence_before_s",
        )
    )


def _latest_reports(reports: DataFrame) -> DataFrame:
    state_columns = ("ts_local", *LINE_DIRECTION, "lat", "lon")
    latest = first_row("age", *state_columns)
    return (
        reports.withColumn("age", -clock.to_epoch_seconds(F.col("ts_local")))
        .groupBy("prefixo")
        .agg(
            *[latest[name].alias(name) for name in state_columns],
            F.count("*").alias("n_reports"),
        )
    )
