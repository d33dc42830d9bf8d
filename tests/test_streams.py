"""Tests that streaming output matches batch output despite late files, restarts and replayed batches."""

from __future__ import annotations
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbline import Lake, schemas
from kerbline.queries.dataset import Dataset
from kerbline.queries.sql import build_statement
from kerbline.streaming import lake as lake_streams
from kerbline.streaming.running import TriggerConfig
from tests.awkward import write_dataset
from tests.support import (
    make_arrow_table,
    make_position,
    make_snapshot,
    make_snapshot_path,
    collect_sorted_rows,
)

MIDNIGHT = datetime(2025, 9, 10)
DRAIN = TriggerConfig(drain=True)

HOURLY_LIVE_STREAMS = {
    "stream_new_fixes",
    "stream_sliding_fleet",
    "stream_vehicle_sessions",
    "stream_terminal_traffic",
    "stream_unserved_alerts",
}


def make_document(
    minute: int, *vehicles: tuple[str, str], feed: str = "f1"
) -> tuple[str, datetime, str]:
    timestamp = MIDNIGHT + timedelta(minutes=minute)
    positions = [
        make_position(vehicle_id, timestamp, cod_linha=line)
        for vehicle_id, line in vehicles
    ]
    return make_snapshot_path(timestamp, feed), timestamp, make_snapshot(*positions)


# The late files merge two sessions across midnight, duplicate a position, retract a day's only
# alert and are older than the latest snapshot. The malformed document is synthetic.
ON_TIME_DOCUMENTS = [
    make_document(-7, ("1", "L1")),
    make_document(7, ("1", "L1")),
    make_document(70, ("1", "L1")),
]
UNAFFECTED_DOCUMENTS = [
    make_document(minute, ("1", "L1"), ("3", "L2")) for minute in (-300, 330)
]
LATE_DOCUMENTS = [
    make_document(-1, ("1", "L1"), ("2", "L2")),
    make_document(7, ("1", "L1"), feed="copy"),
    (make_snapshot_path(MIDNIGHT), MIDNIGHT, '{"l": ['),
]
POLLS = [
    (poll_id, "f1", timestamp, timestamp, 200, payload)
    for poll_id, (_, timestamp, payload) in enumerate(
        ON_TIME_DOCUMENTS + LATE_DOCUMENTS
    )
]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> Dataset:
    tables = {
        "snapshot_files": ON_TIME_DOCUMENTS + UNAFFECTED_DOCUMENTS + LATE_DOCUMENTS,
        "feed_polls": POLLS,
        "gtfs_stops": [
            ("terminal", "-20", "-45", 1),
            ("s", "-20", "-45"),
            ("t", "-20", "-44"),
        ],
        "gtfs_routes": [("r2", "L2")],
        "gtfs_trips": [("evening", "r2", "WK", 0), ("night", "r2", "WK", 0)],
        "gtfs_stop_times": [
            ("evening", "23:30:00", "s", 1),
            ("evening", "23:50:00", "t", 2),
            ("night", "25:00:00", "s", 1),
        ],
        "gtfs_calendar": [("WK", 1, 1, 1, 1, 1, 0, 0)],
    }
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("arrivals"), tables))


def write_input_batch(
    lake: Lake, batch_name: str, documents: list[tuple], polls: list[tuple]
) -> None:
    for directory, schema, rows in [
        (lake.bronze.mixed_path, schemas.DOCUMENTS, documents),
        (lake.poll_inbox, schemas.POLLS, polls),
    ]:
        Path(directory).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(schema, rows), f"{directory}/{batch_name}.parquet"
        )


def test_running_stream_ingests_new_raw_files(lake):
    Path(lake.bronze.path).mkdir(parents=True)
    query = lake_streams.stream_positions(lake, TriggerConfig(interval="1 second"))
    try:
        for path, _, payload in ON_TIME_DOCUMENTS[:2]:
            temp_file = Path(lake.bronze.path, f"{path}.tmp")
            temp_file.parent.mkdir(parents=True)
            temp_file.write_text(payload, "utf-8")
            temp_file.rename(temp_file.with_suffix(""))
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(lake.positions.read(), "dt", "hh") == [
        ("2025-09-09", "23"),
        ("2025-09-10", "00"),
    ]
