"""Scalability tests for reuse of intermediate results, shuffle counts and bounded partition sizes."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from kerbline.queries.catalog import all_queries
from kerbline.toolkit import joins, layout
from tests.awkward import write_dataset
from tests.support import (
    get_physical_plan,
    offset_coordinates,
    make_position,
    collect_sorted_rows,
)

QUERIES = all_queries()
MORNING = datetime(2025, 9, 8, 8)
N_BUSES, N_STOPS = 11, 6


@pytest.fixture
def network(tmp_path, monkeypatch) -> str:
    """Write a synthetic line running one minute late. Positions and stop times each need 11 partitions."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", N_STOPS)
    stop_coords = [offset_coordinates(500 * stop, 0) for stop in range(N_STOPS)]
    stop_times = [
        (str(vehicle_id), stop, MORNING + timedelta(minutes=20 * vehicle_id + 2 * stop))
        for vehicle_id in range(N_BUSES)
        for stop in range(N_STOPS)
    ]
    delay = timedelta(minutes=1)
    tables = {
        "positions": [
            make_position(vehicle_id, departure + delay, **stop_coords[stop])
            for vehicle_id, stop, departure in stop_times
        ],
        "gtfs_routes": [{"route_id": "R", "route_short_name": "L1", "agency_id": "A"}],
        "gtfs_stops": [
            {
                "stop_id": str(stop),
                "stop_lat": str(coords["lat"]),
                "stop_lon": str(coords["lon"]),
            }
            for stop, coords in enumerate(stop_coords)
        ],
        "gtfs_trips": [
            {
                "trip_id": str(vehicle_id),
                "route_id": "R",
                "service_id": "S",
                "direction_id": 0,
            }
            for vehicle_id in range(N_BUSES)
        ],
        "gtfs_stop_times": [
            {
                "trip_id": vehicle_id,
                "stop_id": str(stop),
                "stop_sequence": stop,
                "departure_time": f"{departure:%T}",
            }
            for vehicle_id, stop, departure in stop_times
        ],
        "gtfs_calendar": [
            {
                "service_id": "S",
                "monday": 1,
                "start_date": "20250901",
                "end_date": "20250930",
            }
        ],
    }
    return write_dataset(tmp_path, tables)


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        return lambda df: plans.append(get_physical_plan(df)) or method(df)

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


def list_shuffles(*plans: str) -> list[str]:
    """List the keys and partition count of each hash-partitioned shuffle in the given plans."""
    normalized_plans = re.sub(r"#\d+L?", "", "".join(plans))
    return re.findall(r"Exchange hashpartitioning\((.*?\d)\),", normalized_plans)


def count_column_scans(column: str, *plans: str) -> int:
    """Count the file scans that read a column."""
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", "".join(plans)))


def test_trip_matching_scans_positions_and_stop_times_once(
    spark, network, stored_plans
):
    matches_df = QUERIES["match_runs_to_trips"](spark, network)

    assert (
        count_column_scans("ts_posicao", *stored_plans)
        == count_column_scans("departure_time", *stored_plans)
        == 1
    )
    assert (
        collect_sorted_rows(matches_df, "status", "deviation_s")
        == [("matched", 60)] * N_BUSES
    )


def test_operated_timetable_scans_stops_and_stop_times_once(
    spark, network, stored_plans
):
    operated_df = QUERIES["operated_timetable"](spark, network)

    assert (
        count_column_scans("stop_lat", *stored_plans)
        == count_column_scans("departure_time", *stored_plans)
        == 1
    )
    assert (
        collect_sorted_rows(operated_df, "source", "delay_s")
        == [("observed", 60)] * N_BUSES * N_STOPS
    )


def test_service_delivery_scans_stop_times_once(spark, network, stored_plans):
    delivery_df = QUERIES["operator_service_delivery"](spark, network)

    assert (
        count_column_scans(
            "departure_time", get_physical_plan(delivery_df), *stored_plans
        )
        == 1
    )
    assert collect_sorted_rows(delivery_df, "n_operated", "operated_km") == [
        (N_BUSES, pytest.approx(27.5))
    ]


def test_shape_refinement_adds_no_shuffle_or_materialization(
    spark, network, stored_plans
):
    shape_df = QUERIES["infer_line_shapes"](spark, network)

    shuffles = list_shuffles(get_physical_plan(shape_df), *stored_plans)
    assert not [keys for keys in shuffles if re.search(r"\b(cell|order|count)\b", keys)]
    assert collect_sorted_rows(shape_df, "point_no", "n_fixes") == [
        (i + 1, N_BUSES) for i in range(N_STOPS)
    ]


def test_schedule_deviation_scans_stop_times_once_and_aggregates_in_bounded_partitions(
    spark, network, stored_plans
):
    deviations_df = QUERIES["schedule_deviation"](spark, network)

    assert count_column_scans("departure_time", *stored_plans) == 1
    assert "cod_linha, sentido, stop_id, service_id, 11" in list_shuffles(*stored_plans)
    assert collect_sorted_rows(deviations_df, "delay_s") == [(60,)] * N_BUSES * N_STOPS


def test_all_headway_shuffles_are_sized_by_row_count(spark, network):
    headways_df = QUERIES["observed_headways"](spark, network)

    assert {
        keys.split()[-1] for keys in list_shuffles(get_physical_plan(headways_df))
    } == {"11"}
    assert (
        collect_sorted_rows(headways_df, "n_headways", "max_headway_s")
        == [(10, 1_200)] * N_STOPS
    )


def test_missed_polls_are_counted_without_joining_every_poll(
    spark, tmp_path, stored_plans
):
    minutes_by_vehicle = {
        "steady": range(950, 1_090, 2),
        "patchy": [959, 960, 1_080],
        "resting": [950, 1_088],
    }
    rows = [
        make_position(vehicle_id, MORNING + timedelta(minutes=minute))
        for vehicle_id in minutes_by_vehicle
        for minute in minutes_by_vehicle[vehicle_id]
    ]

    scores_df = QUERIES["faulty_tracker_scores"](
        spark, write_dataset(tmp_path, {"positions": rows})
    )

    assert not [keys for keys in list_shuffles(*stored_plans) if "polled" in keys]
    silent_shares = dict(collect_sorted_rows(scores_df, "prefixo", "silent_share"))
    assert silent_shares == {"steady": 1 / 71, "patchy": 59 / 62, "resting": 0}


def test_peak_fleet_counts_vehicles_per_poll_in_bounded_partitions(spark, network):
    peaks_df = QUERIES["peak_fleet"](spark, network)

    assert "dt, cod_linha, hh, hr, 11" in list_shuffles(get_physical_plan(peaks_df))
    assert collect_sorted_rows(
        peaks_df, "n_polls", "peak_vehicles", "day_vehicles"
    ) == [(66, 1, N_BUSES)]


def test_stop_times_are_cleaned_and_numbered_in_one_shuffle_sized_by_row_count(
    spark, network
):
    stop_times_df = QUERIES["timetable_calls"](spark, network)

    shuffles = list_shuffles(get_physical_plan(stop_times_df))
    assert "trip_id, 11" in shuffles
    assert not [keys for keys in shuffles if "stop_sequence" in keys]
    assert stop_times_df.count() == N_BUSES * N_STOPS


def test_trips_are_copartitioned_with_stop_times(spark, network):
    stop_times_df = QUERIES["timetable_calls"](spark, network)

    assert list_shuffles(get_physical_plan(stop_times_df)) == ["trip_id, 11"] * 2
    assert (
        collect_sorted_rows(stop_times_df, "route_id", "service_id")
        == [("R", "S")] * N_BUSES * N_STOPS
    )


@pytest.mark.parametrize(
    ("n_trips", "n_repeats", "is_gathered"), [(65, 2, True), (1, 130, False)]
)
def test_trips_outnumbering_stop_times_are_repartitioned_separately_unless_skewed(
    spark, tmp_path, monkeypatch, n_trips, n_repeats, is_gathered
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    tables = {
        "gtfs_trips": [
            {"trip_id": str(trip_id), "route_id": f"R{repeat}"}
            for trip_id in range(n_trips)
            for repeat in range(n_repeats)
        ],
        "gtfs_stop_times": [{"trip_id": "0", "stop_id": "a", "stop_sequence": 1}],
    }

    stop_times_df = QUERIES["timetable_calls"](spark, write_dataset(tmp_path, tables))

    assert (
        "trip_id, 13" in list_shuffles(get_physical_plan(stop_times_df))
    ) == is_gathered
    assert collect_sorted_rows(stop_times_df, "trip_id", "route_id") == [("0", "R0")]


def test_skips_repartitioning_on_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    df = spark.range(100).selectExpr("id", "greatest(id, 50) AS hot")

    assert layout.measure_partitioning(df, "id") == (10, ("id",))
    assert layout.measure_partitioning(df, "hot").gather(df) is df


def test_punctuality_evaluates_departures_without_reshuffling_after_join(
    spark, network, stored_plans
):
    punctuality_df = QUERIES["line_punctuality"](spark, network)

    assert count_column_scans("departure_time", *stored_plans) == 1
    assert not [
        keys
        for keys in list_shuffles(get_physical_plan(punctuality_df))
        if "departure_local" in keys
    ]
    assert collect_sorted_rows(punctuality_df, "n_punctual", "mean_delay_s") == [
        (N_BUSES * N_STOPS, 60)
    ]


def test_bunching_flags_and_aggregates_small_polls_in_one_shuffle(spark, network):
    bunching_df = QUERIES["bus_bunching"](spark, network)

    assert list_shuffles(get_physical_plan(bunching_df)) == [
        "dt, hh, cod_linha, sentido, 11"
    ]
    assert collect_sorted_rows(bunching_df, "n_fixes", "n_bunched") == [
        (12, 0),
        (18, 0),
        (18, 0),
        (18, 0),
    ]


def test_segments_reuse_bounded_partitions_of_stop_visits(spark, network, stored_plans):
    forecast_df = QUERIES["travel_time_forecast"](spark, network)

    (segments_plan,) = (
        plan for plan in stored_plans if count_column_scans("ts_posicao", plan)
    )
    assert {keys for keys in list_shuffles(segments_plan) if "prefixo" in keys} == {
        "prefixo, 11"
    }
    assert collect_sorted_rows(forecast_df, "actual_s") == [(120,)] * N_BUSES * (
        N_STOPS - 1
    )


def test_segments_join_stops_and_model_in_bounded_partitions_without_broadcast(
    spark, network, stored_plans, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", N_BUSES)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    forecast_df = QUERIES["travel_time_forecast"](session, network)

    expected_shuffles = {
        "from_stop_id, 5",
        "to_stop_id, 5",
        "from_stop_id, to_stop_id, 5",
    }
    assert expected_shuffles <= set(list_shuffles(*stored_plans))
    assert collect_sorted_rows(forecast_df, "actual_s") == [(120,)] * N_BUSES * (
        N_STOPS - 1
    )


def test_join_lookup_matches_left_join_and_avoids_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 20)
    key_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key"
    df = spark.range(300, numPartitions=15).selectExpr("id", key_expr)
    lookup_df = spark.range(200).selectExpr("nullif(id, 0) AS key", "-id AS value")

    joined_df = joins.join_lookup(df, lookup_df, "key")

    assert (
        joined_df.sort("id").collect()
        == df.join(lookup_df, "key", "left").sort("id").collect()
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_sizes_df, "count")) <= (20,)
