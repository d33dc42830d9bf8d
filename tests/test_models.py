"""Tests that the modelling and matching operators recover known patterns in small synthetic networks."""

from __future__ import annotations

import itertools
import logging
import random
import re
from datetime import datetime, timedelta
from statistics import fmean

import pyarrow as pa
import pytest

from kerbline import schemas
from kerbline.operators import forecasts, shapes, trackers
from kerbline.operators.line_profiles import line_profile_clusters
from kerbline.operators.movement import clean_fixes
from kerbline.toolkit import polylines
from tests.support import (
    make_df,
    offset_coordinates,
    make_position,
    segment_distance_m,
    timetable,
    collect_sorted_rows,
    format_utc_timestamp,
)

MONDAY_7AM = datetime(2025, 9, 8, 7)


def make_fixes_df(spark, rows):
    return clean_fixes(make_df(spark, schemas.POSITIONS, rows))


def run(vehicle_id, start_minute, stops=range(7), **overrides):
    """Build position records for a vehicle passing stops one kilometre and four minutes apart."""
    arrival_times = {
        stop: MONDAY_7AM + timedelta(minutes=start_minute + 4 * stop) for stop in stops
    }
    return [
        make_position(
            vehicle_id, timestamp, **offset_coordinates(1_000 * stop, 0), **overrides
        )
        for stop, timestamp in arrival_times.items()
    ]


def plan(spark, start_minutes, route_names=("L1",)):
    """Build a timetable over the stops used by ``run``, with trip starts in minutes after Monday 07:00."""
    return timetable(
        spark,
        routes=[("r", name) for name in route_names],
        stops=[
            (f"s{i}", *map(str, offset_coordinates(1_000 * i, 0).values()))
            for i in range(7)
        ],
        trips=[(trip_id, "r", "WK", 0) for trip_id in start_minutes],
        stop_times=[
            (
                trip_id,
                f"{MONDAY_7AM + timedelta(minutes=start_minute + 4 * i):%H:%M:%S}",
                f"s{i}",
                i,
            )
            for trip_id, start_minute in start_minutes.items()
            for i in range(7)
        ],
        calendar=[("WK", 1, 1, 1, 1, 1, 0, 0, "20250901", "20250930")],
    )


def test_shape_inference_preserves_length_and_spacing_on_long_winding_route(spark):
    def get_route_offset(distance_m):
        leg, leg_distance_m = divmod(distance_m, 3_000)
        east_m = min(leg_distance_m, 2_000)
        return (
            2_000 - east_m if leg % 2 else east_m
        ), 1_000 * leg + leg_distance_m - east_m

    rows = [
        make_position(
            str(vehicle_id),
            MONDAY_7AM + timedelta(seconds=30 * step),
            **offset_coordinates(*get_route_offset(distance_m)),
        )
        for vehicle_id in range(8)
        for step, distance_m in enumerate(range(25 * vehicle_id, 150_000, 200))
    ]

    shape = (
        shapes.infer_line_shapes(make_fixes_df(spark, rows))
        .orderBy("point_no")
        .collect()
    )

    assert shape[-1].distance_m == pytest.approx(150_000, rel=0.04)
    assert len(shape) == pytest.approx(1_500, rel=0.04)


def test_shape_inference_is_robust_to_noise_detours_and_gps_jumps(spark):
    def get_route_offset(distance_m):
        return min(distance_m, 3_000), max(distance_m - 3_000, 0)

    rng, rows = random.Random(1), []
    for vehicle_id in range(80):
        end_m = 6_000 if vehicle_id % 3 else rng.randrange(1_000, 5_000)
        for step, distance_m in enumerate(range(rng.randrange(600), end_m, 600)):
            east_m, north_m = (
                value + rng.gauss(0, 10) for value in get_route_offset(distance_m)
            )
            north_m -= 700 if vehicle_id % 16 == 1 and step in (1, 2) else 0
            east_m += 9_000 if rng.random() < 0.02 else 0
            timestamp = MONDAY_7AM + timedelta(minutes=2 * step)
            rows.append(
                make_position(
                    str(vehicle_id), timestamp, **offset_coordinates(east_m, north_m)
                )
            )

    shape = (
        shapes.infer_line_shapes(make_fixes_df(spark, rows))
        .orderBy("point_no")
        .collect()
    )

    inferred_points = [(row.lat, row.lon) for row in shape]
    ground_truth_points = [
        tuple(offset_coordinates(*get_route_offset(distance_m)).values())
        for distance_m in range(100, 5_900, 37)
    ]
    errors = [
        min(
            segment_distance_m(point, *segment)
            for segment in itertools.pairwise(inferred_points)
        )
        for point in ground_truth_points
    ]
    assert max(errors) < 60
    assert shape[-1].distance_m == pytest.approx(6_000, rel=0.05)
    assert inferred_points[0][1] < inferred_points[-1][1]


def test_stationary_or_straight_tracks_of_any_length_simplify_to_endpoints(spark):
    rows = [
        make_position("busy", MONDAY_7AM + timedelta(seconds=i)) for i in range(5_000)
    ]
    rows += [
        make_position("three days", MONDAY_7AM + timedelta(minutes=2 * i))
        for i in range(2_160)
    ]
    rows += run("over midnight", 1_000, range(25))

    simplified_table = shapes.simplify_tracks(make_fixes_df(spark, rows)).toArrow()

    counts = simplified_table.group_by("prefixo").aggregate(
        [("kept", "count"), ("kept", "sum")]
    )
    assert sorted(tuple(row.values()) for row in counts.to_pylist()) == [
        ("busy", 5_000, 2),
        ("over midnight", 25, 2),
        ("three days", 2_160, 2),
    ]


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_simplification_is_independent_of_batch_size(batch_rows):
    track_points = [
        (i, track_size) for track_size in (7, 1, 3, 2, 12, 4) for i in range(track_size)
    ]
    degrees = [0.01 * i for i, _ in track_points]
    input_table = pa.table(
        {"lat": degrees, "lon": degrees, "is_first": [i == 0 for i, _ in track_points]}
    )

    flagged_table = pa.Table.from_batches(
        polylines.flag_kept(input_table.to_batches(batch_rows), 100)
    )

    assert flagged_table["kept"].to_pylist() == [
        i in (0, track_size - 1) for i, track_size in track_points
    ]


def test_reporting_gaps_across_hours_are_flagged_but_long_breaks_are_not(spark):
    reporting_predicates = {
        "silent": lambda poll: poll % 30 < 10,
        "split": lambda poll: poll % 150 < 30,
    }
    rows = [
        make_position(vehicle_id, MONDAY_7AM + timedelta(minutes=2 * poll))
        for vehicle_id in [*reporting_predicates, *map(str, range(10))]
        for poll in range(180)
        if vehicle_id not in reporting_predicates
        or reporting_predicates[vehicle_id](poll)
    ]

    scores_df = trackers.faulty_tracker_scores(make_df(spark, schemas.POSITIONS, rows))

    flagged_rows = collect_sorted_rows(
        scores_df.filter("needs_repair"), "prefixo", "main_fault", "silent_share"
    )
    assert flagged_rows == [("silent", "silent", 100 / 160)]


def test_detects_and_classifies_each_tracker_fault_type(spark):
    fault_types = ("clock", "frozen", "garbled", "jump", "silent")
    rng, rows = random.Random(1), []
    for vehicle_id, poll in itertools.product(
        [*fault_types, *map(str, range(30))], range(120)
    ):
        timestamp = MONDAY_7AM + timedelta(minutes=2 * poll)
        fault_overrides = {
            "clock": {
                "ts_posicao": format_utc_timestamp(timestamp + timedelta(minutes=9))
            },
            "frozen": {
                "ts_posicao": format_utc_timestamp(
                    timestamp - timedelta(minutes=2 * (poll % 4))
                )
            },
            "garbled": {"lat": 999.0} if poll % 3 == 0 else {},
            "jump": offset_coordinates(50_000, 0) if poll % 8 == 0 else {},
        }
        if rng.random() > (0.6 if vehicle_id == "silent" else 0.03):
            rows.append(
                {
                    **make_position(
                        vehicle_id, timestamp, **offset_coordinates(100 * poll, 0)
                    ),
                    **fault_overrides.get(vehicle_id, {}),
                }
            )
    rows.append(make_position("one bad report", MONDAY_7AM, lat=None))

    scores_df = trackers.faulty_tracker_scores(make_df(spark, schemas.POSITIONS, rows))

    flagged_rows = collect_sorted_rows(
        scores_df.filter("needs_repair"), "prefixo", "main_fault", "rank"
    )
    assert [row[:2] for row in flagged_rows] == list(zip(fault_types, fault_types))
    assert max(row[2] for row in flagged_rows) <= len(fault_types)


def get_last_logged_mae(caplog):
    return float(re.findall(r"mean absolute error .* model (\S+),", caplog.text)[-1])


def test_fleet_forecast_learns_peak_hours_without_test_data_leakage(spark, caplog):
    caplog.set_level(logging.INFO, forecasts.log.name)

    def run_backtest(test_week_increase):
        rows = [
            make_position(
                str(vehicle_id),
                MONDAY_7AM + timedelta(days=day, hours=hour),
                cod_linha=line,
            )
            for day in range(14)
            for line, fleet_size in {
                "small": 1,
                "large": 3,
                "new": int(day > 7),
            }.items()
            for hour, factor in {0: 3, 5: 1}.items()
            for vehicle_id in range(
                fleet_size * (factor + test_week_increase * (day >= 7))
            )
        ]
        forecast_df = forecasts.fleet_forecast(make_df(spark, schemas.POSITIONS, rows))
        return collect_sorted_rows(
            forecast_df, "cod_linha", "dt", "hh", "predicted_fleet", "frota_ativa"
        )

    original_rows = run_backtest(0)
    perturbed_rows = run_backtest(2)

    assert [row[3] for row in perturbed_rows] == pytest.approx(
        [row[3] for row in original_rows]
    )
    assert all(
        row[3] == pytest.approx(row[4]) for row in original_rows if row[0] != "new"
    )
    assert get_last_logged_mae(caplog) == pytest.approx(
        fmean(abs(r[3] - r[4]) for r in perturbed_rows)
    )


def test_travel_time_forecast_learns_slow_segments_without_test_data_leakage(
    spark, caplog
):
    caplog.set_level(logging.INFO, forecasts.log.name)
    stops = [
        (f"s{i}", *map(str, offset_coordinates(500 * i, 0).values())) for i in range(3)
    ]
    schema = "prefixo string, arrival_local timestamp_ntz, cod_linha string, sentido int, stop_id string"

    def run_backtest(test_week_delay_s):
        visits = [
            (
                "1",
                MONDAY_7AM + timedelta(days=day, seconds=offset_s),
                "L1",
                1,
                f"s{stop}",
            )
            for day in range(14)
            for stop, offset_s in enumerate(
                [0, 60, 660 + test_week_delay_s * (day >= 7)]
            )
        ]
        forecast_df = forecasts.travel_time_forecast(
            make_df(spark, schema, visits), timetable(spark, stops=stops).stops
        )
        return collect_sorted_rows(
            forecast_df, "start_local", "predicted_s", "actual_s", "baseline_s"
        )

    original_rows = run_backtest(0)
    perturbed_rows = run_backtest(300)

    assert len(original_rows) == 14
    assert [row[1] for row in perturbed_rows] == pytest.approx(
        [row[1] for row in original_rows]
    )
    assert all(
        abs(predicted - actual) < abs(baseline - actual) / 3
        for _, predicted, actual, baseline in original_rows
    )
    assert get_last_logged_mae(caplog) == pytest.approx(
        fmean(abs(r[1] - r[2]) for r in perturbed_rows)
    )


def test_lines_with_equal_shares_cluster_together_with_few_distinct_profiles(spark):
    hours_by_line = {
        "night 1": [1],
        "night 2": [2, 3],
        "commuter 1": [7, 17],
        "commuter 2": [8, 16],
    }
    rows = [
        make_position("1", MONDAY_7AM.replace(hour=hour), cod_linha=line)
        for line, hours in hours_by_line.items()
        for hour in hours
    ]

    result_df = line_profile_clusters(make_df(spark, schemas.POSITIONS, rows))

    clusters = [
        cluster for _, cluster in collect_sorted_rows(result_df, "cod_linha", "cluster")
    ]
    assert clusters in ([0, 0, 1, 1], [1, 1, 0, 0])
