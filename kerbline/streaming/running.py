"""Shared streaming helpers: trigger configuration, the position source and query startup."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.operators.documents import extract_positions
from kerbline.sources.lake import Lake


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings and the maximum number of input files per micro-batch.

    If ``drain`` is set, the query processes all available data and stops. Otherwise it triggers
    every ``interval``.
    """

    drain: bool = False
    interval: str = "3 minutes"
    max_files_per_batch: int = 10_000


def read_position_stream(lake: Lake, trigger_config: TriggerConfig) -> DataFrame:
    """Read bronze as a stream of positions, skipping invalid documents."""
    return extract_positions(
        lake.bronze.read_stream(trigger_config.max_files_per_batch)
    )


def start(
    writer: DataStreamWriter, lake: Lake, name: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` if one exists."""
    trigger_kwargs = (
        {"availableNow": True}
        if trigger_config.drain
        else {"processingTime": trigger_config.interval}
    )
    return (
        writer.option("checkpointLocation", lake.checkpoint(name))
        .trigger(**trigger_kwargs)
        .start()
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    lake: Lake,
    name: str,
    trigger_config: TriggerConfig,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch`` at least once."""
    return start(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        lake,
        name,
        trigger_config,
    )
