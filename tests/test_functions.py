"""Tests for column expressions against hand-computed results. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kerbline.functions import address, clock, geo, gtfs, measures, paths
from kerbline.functions.json_text import is_json_value
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, schema="value string"):
        input_df = make_df(
            spark, schema, [key if isinstance(key, tuple) else (key,) for key in cases]
        )
        output_rows = input_df.select(
            column_fn(*map(F.col, input_df.columns))
        ).collect()
        assert dict(zip(cases, [row[0] for row in output_rows])) == cases

    return assert_cases


def test_position_time_parses_only_valid_timestamps_in_tracker_format(check):
    invalid_inputs = [
        None,
        "",
        "2025-02-29T00:00:00Z",
        "2025-01-31T24:00:00Z",
        "2025-01-31T23:59:60Z",
        "2025-01-31T23:59:59",
        "2025-01-31 23:59:59Z",
        "2025-01-31T23:59:59.5Z",
        "2025-01-31T23:59:59Z\n",
        "0000-01-01T00:00:00Z",
    ]
    valid_cases = {"2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59)}
    check(clock.position_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_labels_use_local_time(check):
    def build_labels(utc_time):
        local_time = clock.utc_to_local(utc_time)
        label_fns = (
            clock.minute_label,
            clock.weekday_number,
            clock.weekday_name,
            clock.day_type,
        )
        return F.array(*[label_fn(local_time) for label_fn in label_fns])

    cases = {
        datetime(2025, 11, 3, 2, 59, 30): ["23:59", "0", "Domingo", "Domingo"],
        datetime(2025, 11, 4, 3, 5): ["00:05", "2", "Terça", "Dia útil"],
        datetime(2018, 1, 6, 15): ["12:00", "6", "Sábado", "Sábado"],
        None: [None, None, "Desconhecido", "Desconhecido"],
    }
    check(build_labels, cases, "utc timestamp_ntz")


def test_day_period_changes_at_boundary_hours(check):
    hours_by_period = {
        "Madrugada": ["00", "04", "24", "-5", "x", None],
        "Manhã": ["05", "7", "11"],
        "Tarde": ["12", "17"],
        "Noite": ["18", "23"],
    }
    check(
        clock.day_period,
        {hour: period for period, hours in hours_by_period.items() for hour in hours},
    )


def test_operating_minutes_counts_minute_boundaries(check):
    cases = {
        (datetime(2025, 1, 1, 10, 0, 59), datetime(2025, 1, 1, 10, 1)): 1,
        (datetime(2025, 1, 1, 10, 0), datetime(2025, 1, 1, 10, 0, 59)): 0,
        (datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1, 2)): 121,
        (None, None): None,
    }
    check(measures.operating_minutes, cases, "first timestamp_ntz, last timestamp_ntz")


def test_collection_stamp_truncates_to_seconds_and_round_trips(check):
    timestamp = datetime(2025, 3, 9, 2, 30, 5)
    cases = {timestamp.replace(microsecond=999_999): "20250309_023005"}
    check(clock.collection_stamp, cases, "time timestamp_ntz")
    check(
        clock.stamp_time,
        {"20250309_023005": timestamp, "20250931_000000": None, "": None},
    )


def test_gtfs_hour_parses_integer_before_colon_modulo_24(check):
    valid_cases = {
        "06:10:00": 6,
        "24:00:00": 0,
        "25:10:00": 1,
        " 7 :05": 7,
        "7:xx": 7,
        "-1:00": 23,
    }
    overflow_cases = {f"{10**30 + 1}:00": (10**30 + 1) % 24}
    check(
        gtfs.gtfs_hour,
        valid_cases
        | overflow_cases
        | dict.fromkeys(["7", "7.5:00", ":7", "bad", "", None]),
    )


def test_service_seconds_parses_strictly_and_does_not_wrap_at_midnight(check):
    valid_cases = {" 6:05:01 ": 21_901, "25:10:00": 90_600}
    check(
        gtfs.service_seconds,
        valid_cases | dict.fromkeys(["06:60:00", "100:00:00", "6:05", None]),
    )


def test_coordinate_parses_only_finite_decimal_numbers(check):
    valid_cases = {"-23.5": -23.5, " +1e2 ": 100.0, ".5": 0.5, "5.": 5.0, "999": 999.0}
    invalid_inputs = ["", "x", "NaN", "Infinity", "1e999", "-23,5", "1d", "0x1p3", None]
    check(gtfs.coordinate, valid_cases | dict.fromkeys(invalid_inputs))


def test_service_day_type_requires_exact_calendar_pattern(check):
    cases = {
        (1, 1, 1, 1, 1, 0, 0): "Dia útil",
        (0, 0, 0, 0, 0, 1, 0): "Sábado",
        (0, 0, 0, 0, 0, 0, 1): "Domingo",
        (1, 1, 1, 1, 1, 1, 1): "Outro",
        (1, 1, 1, 1, 1, None, 0): "Outro",
        (0, 0, 0, 0, 0, 2, 0): "Outro",
    }
    schema = ", ".join(f"{day} bigint" for day in gtfs.DAY_COLUMNS)
    check(lambda *flags: gtfs.service_day_type(flags), cases, schema)


def test_extract_partition_value_uses_last_matching_directory(check):
    cases = {
        "dt=1/hh=2/a.json": "1",
        "x/dt=1/dt=a=b/a.json": "a=b",
        "dt=/a.json": "",
        "xdt=1/dt=2.json": None,
    }
    check(lambda path: paths.extract_partition_value(path, "dt"), cases)


def test_is_json_value_requires_exactly_one_valid_value(check):
    valid_inputs = ["null", " {} \n", "[1, 2]", '"a"', "-1.5e3", '{"a": 1, "a": 2}']
    invalid_inputs = [
        None,
        "",
        " ",
        "NULL",
        "{",
        "{}{}",
        "{}]}",
        "1,2",
        "{'a': 1}",
        "NaN",
        "[1,]",
        '"\t"',
    ]
    invalid_inputs += ['1],"items":[1,1', '1,1],"other":[1']
    check(
        is_json_value,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_address_fallback_skips_empty_fields_except_the_last(check):
    def extract_street(response):
        return address.extract_address_fields(address.parse_address(response))[
            "endereco_logradouro"
        ]

    cases = {
        '{"address": {"road": " R ", "footway": "F"}}': " R ",
        '{"address": {"road": "", "pedestrian": "P"}}': "P",
        '{"address": {"footway": ""}}': "",
        '{"address": {"road": ""}}': None,
        '{"address": {"road": "R"}, "cut": ': None,
        '{"address": "R"}': None,
        '{"error": "x"}': None,
    }
    check(extract_street, cases)


def test_haversine_handles_identical_antimeridian_and_antipodal_points(check):
    def compute_distance_m(lat_a, lon_a, lat_b, lon_b):
        return F.floor(
            geo.haversine_m(geo.Point(lat_a, lon_a), geo.Point(lat_b, lon_b))
        )

    cases = {
        (-23.5, -46.6, -23.5, -46.6): 0,
        (0.0, 179.5, 0.0, -179.5): 111_194,
        (12.0, 20.0, -12.0, -160.0): 20_015_086,
    }
    check(compute_distance_m, cases, "a double, b double, c double, d double")
