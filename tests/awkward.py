"""A small dataset with many edge cases. All data, including the corrupt text, is synthetic.

Values are drawn from small pools, so nulls, duplicate keys and ties are common. Bus trips span
midnight and a DST transition, and the network has parts on the date line and at the north pole.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from kerbline import schemas
from tests.support import (
    make_arrow_table,
    offset_coordinates,
    make_position,
    make_snapshot,
    make_snapshot_path,
)

TABLES = {
    "positions": schemas.POSITIONS,
    "snapshot_files": schemas.DOCUMENTS,
    "feed_polls": schemas.POLLS,
    "gazetteer": schemas.GAZETTEER,
    "gtfs_routes": schemas.GTFS["routes"] + ", agency_id string, route_desc string",
    "gtfs_stops": schemas.GTFS["stops"]
    + ", stop_code string, stop_name string, stop_desc string, zone_id string",
    "gtfs_trips": schemas.GTFS["trips"],
    "gtfs_stop_times": schemas.GTFS["stop_times"],
    "gtfs_calendar": schemas.GTFS["calendar"],
}

# By code point the full-width letter sorts before the emoji; in UTF-16 it sorts after it.
_BUSES = ["1", "01", "2", "", " ", "é", "ｚ", "🚌", None]
_LINE_CENTRES = {
    "L1": (-20.0, -45.0),
    "l1 ": (-20.0, -45.0),
    "🚏": (10.0, 179.998),
    "ｚ": (89.99, 0.0),
}
_TEXTS = ["a", "NA", "", None, ' "q", ', "x\\", "two\nlines", "cr\r\nlf", "#", "São"]
_START_TIMES = [
    datetime(2025, 9, day, 23, 40) for day in (1, 2, 3, 4, 6, 9, 10, 13)
] + [
    datetime(2025, 9, 10, 6, 55),
    datetime(2025, 3, 9, 1, 50),
    datetime(1969, 12, 31, 23, 50),
]
_BAD_TIMES = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-09-10T10:00:00",
    "2025-09-10T10:00:00Z\n",
]
_BAD_COORDINATES = [
    (None, 1.0),
    (0.0, -0.0),
    (999.0, 1.0),
    (math.nan, 1.0),
    (0.0, 5.0),
    (90.0, 180.0),
]
_BAD_PAYLOADS = [
    "",
    " \n",
    "NULL",
    "null",
    "{}",
    "[]",
    '{"l": null}',
    '{"l": "x"}',
    '{"hr": 1.5}',
]
_BAD_SERVICE_TIMES = [
    None,
    None,
    "",
    "7:xx",
    "0730",
    "-1:00",
    "06:61:00",
    " 6:05:00 ",
    "99:59:59",
]


def write_dataset(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_rows(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    positions = _make_positions(rng)
    return {
        "positions": positions,
        "snapshot_files": _make_snapshot_files(rng, _make_positions(rng)),
        "feed_polls": _make_polls(rng, positions),
        "gazetteer": _make_places(rng),
        **_make_timetable(rng),
    }


def make_skewed_rows(seed: int = 8) -> dict[str, list]:
    """Return edge-case rows plus a hotspot of places, stops and buses, with one very long trip."""
    rng = random.Random(seed)
    rows_by_table = make_edge_case_rows(seed)

    def sample_hotspot(stddev_m: float) -> dict[str, float]:
        return offset_coordinates(
            400 + rng.gauss(0, stddev_m), 100 + rng.gauss(0, stddev_m)
        )

    rows_by_table["gtfs_trips"].append(("endless", "rL1", "ALL", 0))
    for i in range(1_100):
        address = json.dumps({"address": {"road": str(i), "suburb": str(i % 9)}})
        rows_by_table["gazetteer"].append(
            {"place_id": 1_000 + i, **sample_hotspot(5), "response": address}
        )
        stop_id = f"bay{i % 700}"
        time = f"{7 + i // 60}:{i % 60:02}:00"
        coords = sample_hotspot(2) if i % 9 else sample_hotspot(60)
        rows_by_table["gtfs_stops"].append(
            (stop_id, *map(repr, coords.values()), 0, None if i else "T")
        )
        sequence = i * 9_000
        rows_by_table["gtfs_stop_times"].append(
            ("endless", rng.choice([time, None]), stop_id, sequence)
        )
    for i in range(400):
        time = datetime(2025, 9, 10, 7, 0, i % 60)
        rows_by_table["positions"].append(
            make_position(f"b{i % 300}", time, **sample_hotspot(i * 4))
        )
    return rows_by_table


def _make_positions(rng: random.Random) -> list[dict]:
    rows = []
    for time, bus in [
        (start, bus) for start in _START_TIMES for bus in rng.sample(_BUSES, 6)
    ]:
        line = rng.choice(list(_LINE_CENTRES))
        direction = 1
        offset_m = rng.choice([0, 200])
        for _ in range(14):
            time += timedelta(
                seconds=rng.choice([0, 1, 60, 120, 120, 120, 300, 599, 600, 601])
            )
            offset_m = (offset_m + rng.choice([0, 0, 0, 20, 200, 390])) % 1_400
            if rng.random() < 0.1:
                direction = rng.choice([1, 2, None])
            coords = offset_coordinates(
                offset_m, rng.choice([0, 0, 0, 30, 260]), *_LINE_CENTRES[line]
            )
            row = make_position(bus, time, cod_linha=line, sentido=direction, **coords)
            row["hr"] = f"{time:%H}:{time.minute // 10}0"
            rows += [
                _maybe_corrupt_row(rng, row) for _ in range(rng.choice([1, 1, 1, 3]))
            ]
    rng.shuffle(rows)
    return rows


def _maybe_corrupt_row(rng: random.Random, row: dict) -> dict:
    corruptions = [
        {"ts_posicao": rng.choice(_BAD_TIMES)},
        dict(zip(("lat", "lon"), rng.choice(_BAD_COORDINATES))),
        {"dt": rng.choice(["", "2025-02-30", "a b:c%", "2025-9-1"]), "hh": "07"},
        {"dt": "2025-09-10", "hh": rng.choice(["7", "24", ""])},
        {"hr": rng.choice([None, "24:00", "7:05"])},
        {"cod_linha": rng.choice([None, ""])},
        {"letreiro_origem": rng.choice([None, "centro", "CENTRO "])},
        {"acessivel": rng.choice([None, False])},
    ]
    return {**row, **rng.choice(corruptions)} if rng.random() < 0.25 else row


def _filter_json_serializable(positions: list[dict]) -> list[dict]:
    return [row for row in positions if not math.isnan(row["lat"] or 0)]


def _make_snapshot_files(rng: random.Random, positions: list[dict]) -> list[tuple]:
    files = []
    for i in range(70):
        time = rng.choice(_START_TIMES[-5:-1]) + timedelta(
            seconds=rng.randrange(0, 900, 60)
        )
        path = make_snapshot_path(time, rng.choice(["f1", "f1", "f_2"]))
        name = path.rsplit("/", 1)[1]
        edge_case_paths = [
            name,
            f"x/{path}",
            f"dt=1/hh=2/{path}",
            f"{path}.tmp",
            f"dt=/hh=a b/{name}",
        ]
        edge_case_paths += [
            path.replace("_f1", ""),
            path.replace("_2025", "_2525x"),
            f"dt=1/{name}",
        ]
        payload = make_snapshot(*_filter_json_serializable(positions[i::70]))
        bad_payloads = [*_BAD_PAYLOADS, payload[:-9], payload + "}]", f"[{payload}]"]
        files.append(
            (
                rng.choice(edge_case_paths) if rng.random() < 0.25 else path,
                time + timedelta(seconds=rng.choice([-1.5, 0, 0.000001, 200_000])),
                rng.choice(bad_payloads) if rng.random() < 0.25 else payload,
            )
        )
    return list({file[0]: file for file in files}.values())


def _make_polls(rng: random.Random, positions: list[dict]) -> list[tuple]:
    polls = []
    serializable = _filter_json_serializable(positions)
    for poll_id in range(40):
        started_at = rng.choice(
            [*_START_TIMES[-4:-1], datetime(2025, 9, 20, 7, 59, 59, 999_999)]
        )
        finished_at = started_at + timedelta(seconds=rng.choice([0.25, 60, 60.000001]))
        poll = (
            poll_id,
            rng.choice(["f1", "f1", "", "a/dt=9/é"]),
            started_at,
            rng.choice([finished_at] * 5 + [None]),
            rng.choice([200] * 6 + [399, 400, None]),
            rng.choice(
                [make_snapshot(*rng.sample(serializable, 3))] * 15
                + [None, *_BAD_PAYLOADS]
            ),
        )
        polls += [poll] * rng.choice([1, 1, 2])
    rng.shuffle(polls)
    return polls


def _make_places(rng: random.Random) -> list[dict]:
    keys = "road pedestrian footway suburb neighbourhood city town village state postcode".split()
    places = []
    for place_id in rng.sample(range(1_000), 90):
        coords = offset_coordinates(
            rng.randrange(0, 1_400, 100),
            rng.choice([0, 140, 520]),
            *rng.choice(list(_LINE_CENTRES.values())),
        )
        if rng.random() < 0.1:
            coords = dict(zip(("lat", "lon"), rng.choice(_BAD_COORDINATES)))
        address = {key: rng.choice(["A", "B", "", None]) for key in rng.sample(keys, 6)}
        response = json.dumps({"address": address})
        bad_responses = [
            None,
            response[:-1],
            response + "x",
            "<html>",
            '{"address": null}',
        ]
        places.append(
            {
                "place_id": place_id,
                **coords,
                "response": rng.choice([response] * 15 + bad_responses),
            }
        )
    return places


def _make_timetable(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_texts(count: int) -> list[str | None]:
        return rng.choices(_TEXTS, k=count)

    routes = [(f"r{line}", line, "Long", 3, *sample_texts(2)) for line in _LINE_CENTRES]
    routes += [
        routes[0],
        ("rL1", "l1 ", None, None, *sample_texts(2)),
        ("007", "L1", "", 3, *sample_texts(2)),
    ]
    routes += [
        (None, "ｚ", "No id", 3, *sample_texts(2)),
        ("", "", None, 3, *sample_texts(2)),
        (None,) * 6,
    ]

    stops = []
    for line, centre in _LINE_CENTRES.items():
        for number in range(12):
            coords = offset_coordinates(
                number // 2 * 240, number % 2 * rng.choice([0, 45, 55]), *centre
            )
            location_type, parent = (
                (1, "T") if number == 0 else (rng.choice([0, None]), None)
            )
            stops.append(
                (
                    f"{line}{number}",
                    *map(repr, coords.values()),
                    location_type,
                    parent,
                    *sample_texts(4),
                )
            )
    edge_case_numbers = [
        None,
        "",
        "x",
        "NaN",
        "1d",
        "1e999",
        "-20,0",
        " -2e1 ",
        "999",
        "0",
        "+.5",
    ]
    for number in edge_case_numbers:
        stop_id = rng.choice([None, "", "L13", "lost"])
        stops.append(
            (stop_id, number, rng.choice(["-45", "0"]), 0, None, *sample_texts(4))
        )

    calendar = [
        ("WK", 1, 1, 1, 1, 1, 0, 0, "20250901", "20250910"),
        ("WK", 1, 1, 1, 1, 1, 0, 0, "20250908", "20250912"),
        ("ALL", 1, 1, 1, 1, 1, 1, 1, "20250301", "20250930"),
        ("SA", 0, 0, 0, 0, 0, 1, 0, "20250901", "20250931"),
        ("SA", 0, 0, 2, None, 0, 1, 0, "20250901", "20250930"),
        (None, 0, 0, 0, 0, 0, 0, 1, "20250901", "20250930"),
        ("OLD", 1, 1, 1, 1, 1, 0, 0, "20250930", "20250901"),
    ]

    trips, stop_times = [], []
    for number in range(70):
        line = rng.choice(list(_LINE_CENTRES))
        trip_id = rng.choice([f"t{number}"] * 20 + [None, "", "t1"])
        route_id = rng.choice(
            [f"r{line}"] * 8 + [None, "007" if line == "L1" else f"?{line}"]
        )
        service_id = rng.choice(["WK", "WK", "ALL", "ALL", "SA", "OLD", "wk", None])
        if rng.random() < 0.95:
            trips.append(
                (trip_id, route_id, service_id, rng.choice([0, 0, 0, 1, None]))
            )
        seconds = rng.choice([25_200, 25_800, 85_200, 86_400]) + rng.choice(
            [0, 300, 600]
        )
        visited_stops = sorted(
            rng.sample(range(13), rng.randrange(8)), reverse=number % 3 == 0
        )
        for sequence, stop in enumerate(visited_stops):
            seconds += rng.choice([0, 61, 120, 120, -200])
            for _ in range(rng.choice([1] * 8 + [2])):
                time = f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
                stop_times.append(
                    (
                        trip_id,
                        rng.choice([time] * 25 + _BAD_SERVICE_TIMES),
                        rng.choice([f"{line}{stop}"] * 30 + [None]),
                        rng.choice([5 * sequence - 5] * 30 + [None]),
                    )
                )
    rng.shuffle(stop_times)
    return {
        "gtfs_routes": routes,
        "gtfs_stops": stops + stops[:3],
        "gtfs_calendar": calendar,
        "gtfs_trips": trips + trips[:3],
        "gtfs_stop_times": stop_times,
    }
