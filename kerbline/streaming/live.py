"""Streaming jobs for live operations: vehicle positions, active service and unserved lines.

Each micro-batch reads and rewrites only the affected hourly partitions, with no lateness cutoff.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.clock import to_epoch_seconds
from kerbline.operators import arrivals, comparison, live
from kerbline.operators.dimensions import get_terminal_points
from kerbline.operators.timetable import Timetable
from kerbline.schemas import HOUR, LINE_DIRECTION
from kerbline.scratch import cached, materialize, materialize_with_metrics
from kerbline.sources.lake import Lake
from kerbline.sources.live import REPORT_HOUR, LiveTables, read_live
from kerbline.sources.tables import Table, AffectedPartitions
from kerbline.streaming.running import (
    TriggerConfig,
    read_position_stream,
    for_each_batch,
)

# An aggregation function and its output table.
_Step = tuple[Callable[[DataFrame], DataFrame], Table]

_VEHICLE_SHARDS = 4


def stream_vehicle_state(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain a table of the latest valid position of each bus.

    Each micro-batch is upserted into Spark's state store, which holds one row per bus. The full
    state is written to the table once per micro-batch and committed shard by shard.
    """
    table = LiveTables(lake).vehicles

    def process_batch(vehicles: DataFrame, _batch_id: int) -> None:
        shard = F.pmod(F.hash("prefixo"), F.lit(_VEHICLE_SHARDS))
        table.replace_partitions(vehicles.withColumn("shard", shard))

    state = live.vehicle_state(read_position_stream(lake, pace))
    return for_each_batch(
        state, process_batch, lake, "vehicle_state", pace, mode="complete"
    )


def stream_next_arrivals(
    lake: Lake, timetable: Timetable, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain a table of the next predicted arrival for each line and stop.

    Every prediction depends on the latest snapshot time, so each micro-batch recomputes the full
    table from the vehicle state.
    """
    table = LiveTables(lake).arrivals
    stop_times = materialize(arrivals.get_main_pattern_stop_times(timetable))
    now_s = F.max(F.when(F.isnull("prefixo"), to_epoch_seconds(F.col("ts_local"))))

    def process_batch(state: DataFrame, _batch_id: int) -> None:
        state, metrics = materialize_with_metrics(state, now_s=now_s)
        table.replace(
            arrivals.predict_next_arrivals(
                state.dropna(subset="prefixo"), stop_times, metrics["now_s"]
            )
        )

    state = live.vehicle_state_with_snapshot_time(
        lake.bronze.read_stream(pace.max_files_per_batch)
    )
    return for_each_batch(
        state, process_batch, lake, "next_arrivals", pace, mode="complete"
    )


def stream_new_fixes(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append each distinct position report once, deduplicating against the output table."""
    table = LiveTables(lake).fixes

    def process_batch(positions: DataFrame, _batch_id: int) -> None:
        with cached(
            _with_hour(live.distinct_reports(positions), "ts_local")
        ) as reports:
            existing_df = table.read_partitions(
                AffectedPartitions(reports, REPORT_HOUR)
            )
            table.append(reports.join(existing_df, reports.columns, "left_anti"))

    return for_each_batch(
        read_position_stream(lake, pace), process_batch, lake, "new_fixes", pace
    )


def stream_sliding_fleet(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain active fleet counts per line over a 15-minute window sliding every 3 minutes."""
    tables = LiveTables(lake)

    def process_batch(positions: DataFrame, batch_id: int) -> None:
        with cached(_with_hour(live.slide_tally(positions), "slide")) as batch_counts:
            _write_batch_counts(tables.slide_tally, batch_counts, batch_id)
            windows = live.with_windows(batch_counts.select("slide"))
            output_hours = AffectedPartitions(
                _with_hour(windows, "window_start"), REPORT_HOUR
            )
            # Also read the following hour, since an hour's last windows overlap it.
            input_times = F.explode(
                F.array("window_start", F.expr("window_start + INTERVAL 1 HOUR"))
            )
            input_hours = AffectedPartitions(
                _with_hour(windows.select(input_times.alias("time")), "time"),
                REPORT_HOUR,
            )
            partial_counts = live.with_windows(
                tables.slide_tally.read_partitions(input_hours)
            )
            fleet_counts = _with_hour(
                live.sliding_fleet(partial_counts), "window_start"
            )
            tables.windows.replace_partitions(output_hours.restrict(fleet_counts))

    return for_each_batch(
        read_position_stream(lake, pace), process_batch, lake, "sliding_fleet", pace
    )


def stream_vehicle_sessions(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Sessionize position reports per bus. A late report can extend a session or merge two."""
    tables = LiveTables(lake)
    process_batch = _make_recount_handler(
        tally=(live.session_tally, tables.session_tally),
        result=(live.merge_hourly_sessions, tables.hourly_sessions),
        time="start_local",
    )
    return for_each_batch(
        read_position_stream(lake, pace), process_batch, lake, "vehicle_sessions", pace
    )


def read_sessions(lake: Lake) -> DataFrame:
    """Read the stored hourly segments as full sessions, with the inactivity gap before each."""
    return live.vehicle_sessions(read_live(LiveTables(lake).hourly_sessions))


def stream_terminal_traffic(
    lake: Lake, stops: DataFrame, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain bus counts per terminal and 15-minute window."""
    tables = LiveTables(lake)
    terminals = materialize(get_terminal_points(stops))
    process_batch = _make_recount_handler(
        tally=(
            lambda positions: live.terminal_tally(positions, terminals),
            tables.terminal_tally,
        ),
        result=(live.terminal_traffic, tables.terminals),
        time="window_start",
    )
    return for_each_batch(
        read_position_stream(lake, pace), process_batch, lake, "terminal_traffic", pace
    )


def stream_unserved_alerts(
    lake: Lake, timetable: Timetable, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain alerts for lines with planned trips but no position reports in a collected hour.

    A late report clears the corresponding alert, with no lateness cutoff.
    """
    tables = LiveTables(lake)
    planned_trips = materialize(comparison.count_planned_trips(timetable))

    def process_batch(positions: DataFrame, batch_id: int) -> None:
        # One bus per line and hour is enough to show that the line was served.
        served_lines = positions.groupBy(*HOUR, *LINE_DIRECTION).agg(
            F.min("prefixo").alias("prefixo")
        )
        with cached(served_lines):
            _write_batch_counts(tables.presence_tally, served_lines, batch_id)
            affected_hours = AffectedPartitions(served_lines, HOUR)
            alerts = (
                comparison.compare_planned_to_observed(
                    tables.presence_tally.read_partitions(affected_hours), planned_trips
                )
                .filter(F.col("status") == "unserved")
                .select(*HOUR, *LINE_DIRECTION, comparison.PLANNED_TRIPS_COLUMN)
            )
            # Add a sentinel row (null line) so each hour is overwritten even if no alerts remain.
            alerts_with_sentinels = alerts.unionByName(
                affected_hours.keys, allowMissingColumns=True
            )
            tables.alerts.replace_partitions(alerts_with_sentinels)

    return for_each_batch(
        read_position_stream(lake, pace), process_batch, lake, "unserved_alerts", pace
    )


def read_alerts(lake: Lake) -> DataFrame:
    """Read the open alerts, excluding the sentinel rows that mark an hour as checked."""
    return (
        LiveTables(lake).alerts.read_or_empty().filter(F.col("cod_linha").isNotNull())
    )


def _make_recount_handler(
    tally: _Step, result: _Step, time: str
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler that writes partial aggregates and recomputes the affected hours."""
    (partial_agg_fn, partial_table), (final_agg_fn, result_table) = tally, result

    def process_batch(positions: DataFrame, batch_id: int) -> None:
        with cached(_with_hour(partial_agg_fn(positions), time)) as batch_counts:
            _write_batch_counts(partial_table, batch_counts, batch_id)
            partial_counts = partial_table.read_partitions(
                AffectedPartitions(batch_counts, REPORT_HOUR)
            )
            result_table.replace_partitions(
                _with_hour(final_agg_fn(partial_counts), time)
            )

    return process_batch


def _write_batch_counts(table: Table, tally: DataFrame, batch_id: int) -> None:
    """Write partial aggregates partitioned by batch ID so that retries are idempotent."""
    table.replace_partitions(tally.withColumn("batch", F.lit(batch_id)))


def _with_hour(df: DataFrame, time: str) -> DataFrame:
    return df.withColumns({"day": F.col(time).cast("date"), "hour": F.hour(time)})
