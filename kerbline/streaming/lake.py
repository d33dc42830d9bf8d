"""Streaming jobs for the lake's main tables: bronze, positions and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline import schemas
from kerbline.operators.documents import extract_positions
from kerbline.operators.summary import vehicle_sightings
from kerbline.plans.landing import land_polls
from kerbline.plans.merges import merge_sightings
from kerbline.plans.refresh import offer_latest, publish_indicators
from kerbline.scratch import cached
from kerbline.sources.bronze import stream_options
from kerbline.sources.lake import Lake
from kerbline.streaming.running import (
    TriggerConfig,
    read_position_stream,
    for_each_batch,
    start,
)


def stream_polls(lake: Lake, pace: TriggerConfig = TriggerConfig()) -> StreamingQuery:
    """Ingest each poll once from the Parquet files that a collector writes to the lake's inbox."""
    reader = lake.spark.readStream.schema(schemas.POLLS)
    polls = reader.options(**stream_options(pace.max_files_per_batch)).parquet(
        lake.poll_inbox
    )
    return for_each_batch(
        polls, lambda batch_df, _: land_polls(lake, batch_df), lake, "polls", pace
    )


def stream_positions(
    lake: Lake, pace: TriggerConfig = TriggerConfig(), files_per_hour: int = 4
) -> StreamingQuery:
    """Append positions from incoming documents to silver with exactly-once semantics.

    Spark's file sink keeps its own commit log, so a lake's positions must be written by either this
    stream or the batch refresh, never both. ``files_per_hour`` caps both the files that a
    micro-batch adds to an hourly partition and the tasks that write them.
    """
    salt = F.pmod(F.xxhash64("prefixo", "ts_posicao"), F.lit(files_per_hour))
    positions = read_position_stream(lake, pace).repartition(*schemas.HOUR, salt)
    writer = positions.writeStream.format("parquet")
    writer = writer.partitionBy(*lake.positions.partition_by).option(
        "path", lake.positions.path
    )
    return start(writer, lake, "positions", pace)


def stream_indicators(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Incrementally update the hourly summary, the four indicators and the latest snapshot.

    Each document is parsed once. A micro-batch rewrites only the affected hours, regardless of age.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(vehicle_sightings(extract_positions(batch_df))) as sightings:
            publish_indicators(lake, merge_sightings(lake, sightings, batch_id))
        offer_latest(lake, batch_df)

    bronze_stream = lake.bronze.read_stream(pace.max_files_per_batch)
    return for_each_batch(bronze_stream, process_batch, lake, "indicators", pace)
