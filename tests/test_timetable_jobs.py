"""Tests for loading a GTFS feed from CSV files on disk."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbline import Lake
from kerbline.sources.csv_records import read_csv
from kerbline.toolkit import sequences
from tests.support import timetable, collect_sorted_rows

TRIPS_CSV = """direction_id,trip_id,route_id,service_id
0,t1,R1,WK
0,t2,R1,WK
1,t3,R1,SA
0,t4,R9,ALL
0,t5,R1,ZZ
0,t6,R1,SU
0,t7,R1,WK
"""
STOP_TIMES_CSV = """trip_id,stop_sequence,departure_time
t1,10,07:05:00
t1,2,06:50:00
t2,1,
t2,2,06:20:00
t3,1,25:10:00
t4,1,08:00:00
t5,1,09:00:00
t6,1,bad
t6,2,10:00:00
"""
CALENDAR_CSV = """service_id,monday,tuesday,wednesday,thursday,friday,saturday
WK,1,1,1,1,1,0
SA,0,0,0,0,0,1
ALL,1,1,1,1,1,1
"""


def write_gtfs_feed(lake: Lake, **files: str) -> None:
    Path(lake.gtfs.path).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        Path(lake.gtfs.path, f"{name}.txt").write_bytes(text.encode())


SINGLE_LINE_CELLS = {
    "A": "A",
    '"a, ""b"""': 'a, "b"',
    '5" tall': '5" tall',
    " #\\ ": " #\\ ",
    "": None,
}
MULTILINE_CELLS = {'"a\r\nb"': "a\r\nb", '"\n\n1,x\n"""': '\n\n1,x\n"', '"c\n"': "c\n"}


@pytest.mark.parametrize(
    "cells", [SINGLE_LINE_CELLS, SINGLE_LINE_CELLS | MULTILINE_CELLS]
)
@pytest.mark.parametrize("n_rows", [40, 12_000])
def test_read_csv_parses_cells_regardless_of_file_size(spark, tmp_path, cells, n_rows):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 9_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw_cells = rng.choices(list(cells), k=n_rows)
    line_endings = rng.choices(["\n", "\r\n", "\r\n \r\n"], k=n_rows)
    body = "".join(
        f"{n},{cell}{ending}"
        for n, (cell, ending) in enumerate(zip(raw_cells, line_endings))
    )
    (tmp_path / "trips.txt").write_bytes(f"trip_id,note\n{body}".encode())

    trips_df = read_csv(session, str(tmp_path / "trips.txt"))

    assert collect_sorted_rows(trips_df) == sorted(
        (str(n), cells[cell]) for n, cell in enumerate(raw_cells)
    )
    if len(body) > 9_000:
        partition_counts_df = trips_df.groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in partition_counts_df.collect()) < n_rows / 4


def test_short_and_long_trip_ordering_strategies_produce_same_calls(spark, monkeypatch):
    stop_times = [
        ("t", "07:00:00", "a", 1),
        ("t", None, "b", 2),
        ("t", "07:10:00", "c", 100_000),
    ]
    short_trip_timetable, long_trip_timetable = (
        timetable(spark, trips=[("t",)], stop_times=stop_times) for _ in range(2)
    )
    assert short_trip_timetable.has_short_trips

    monkeypatch.setattr(sequences, "BLOCK", 2)

    assert not long_trip_timetable.has_short_trips
    for calls_df in (short_trip_timetable.calls, long_trip_timetable.calls):
        assert collect_sorted_rows(calls_df, "call_no", "departure_s") == [
            (1, 25_200),
            (2, 25_500),
            (3, 25_800),
        ]
