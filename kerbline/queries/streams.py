"""Queries that replay a dataset through a stream in micro-batches and return the persisted output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.collection import list_landed_polls
from kerbline.plans.refresh import read_gold
from kerbline.queries.dataset import Dataset
from kerbline.sources.lake import Lake
from kerbline.sources.live import LiveTables, read_live
from kerbline.streaming import lake as lake_streams
from kerbline.streaming import live
from kerbline.streaming.running import TriggerConfig

REPLAY_BATCHES = 3


def stream_land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls into bronze exactly once, despite late or duplicate deliveries."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.empty_lake()
    trigger = _write_replay_files(dataset.polls(), "finished_at", lake.poll_inbox)
    lake_streams.stream_polls(lake, trigger).awaitTermination()
    return list_landed_polls(lake.bronze.read())


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver positions table as snapshots arrive."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    lake_streams.stream_positions(lake, trigger).awaitTermination()
    return lake.positions.read_or_empty()


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the summary, KPIs and latest snapshot, including late-arriving files."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    lake_streams.stream_indicators(lake, trigger).awaitTermination()
    return read_gold(lake)


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live map table with the latest valid position of each bus."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    live.stream_vehicle_state(lake, trigger).awaitTermination()
    return read_live(LiveTables(lake).vehicles)


def stream_new_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish position reports, deduplicated across polls and files."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    live.stream_new_fixes(lake, trigger).awaitTermination()
    return read_live(LiveTables(lake).fixes)


def stream_sliding_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each line's active fleet over a 15-minute window that slides every 3 minutes."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    live.stream_sliding_fleet(lake, trigger).awaitTermination()
    return read_live(LiveTables(lake).windows)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bus's reporting sessions and the gaps between them."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    live.stream_vehicle_sessions(lake, trigger).awaitTermination()
    return live.read_sessions(lake)


def stream_terminal_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buses at each terminal per 15-minute window as snapshots arrive."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    live.stream_terminal_traffic(
        lake, Dataset(spark, data_dir).stops(), trigger
    ).awaitTermination()
    return read_live(LiveTables(lake).terminals)


def stream_unserved_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on lines with planned trips but no bus, retracting alerts when late data arrives."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    timetable = Dataset(spark, data_dir).timetable("routes", "calendar")
    live.stream_unserved_alerts(lake, timetable, trigger).awaitTermination()
    return live.read_alerts(lake)


def stream_next_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the next predicted arrival per line and stop."""
    lake, trigger = _create_backlog_lake(spark, data_dir)
    timetable = Dataset(spark, data_dir).timetable("routes", "stops")
    live.stream_next_arrivals(lake, timetable, trigger).awaitTermination()
    return read_live(LiveTables(lake).arrivals)


def _create_backlog_lake(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, TriggerConfig]:
    """Create a lake with all documents staged in bronze as a streaming backlog."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.empty_lake()
    return lake, _write_replay_files(
        dataset.documents(), "modified_at", lake.bronze.mixed_path
    )


def _write_replay_files(
    rows: DataFrame, arrival_col: str, output_dir: str
) -> TriggerConfig:
    """Write rows range-partitioned by ``arrival_col``; return a trigger that replays them in batches."""
    files_per_batch = max(rows.rdd.getNumPartitions(), 1)
    rows.repartitionByRange(
        REPLAY_BATCHES * files_per_batch, arrival_col
    ).write.parquet(output_dir)
    n_files = len(
        rows.sparkSession.read.schema(rows.schema).parquet(output_dir).inputFiles()
    )
    return TriggerConfig(
        drain=True, max_files_per_batch=math.ceil(n_files / REPLAY_BATCHES)
    )
