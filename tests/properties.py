"""Brute-force property checks for the approximate, machine learning and optimization queries."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest
from duckdb import DuckDBPyConnection

from kerbline.queries.sql import build_statement
from tests.support import assert_same_rows, brute_force_min_vertices, segment_distance_m


def check_weekly_fleet(result: pa.Table, database: DuckDBPyConnection) -> None:
    exact_counts = database.sql(f"""
        WITH used AS (
            FROM ({build_statement("timed_positions")})
            WHERE cod_linha IS NOT NULL AND prefixo IS NOT NULL AND real_date IS NOT NULL
        )
        SELECT
            d.dt, cod_linha, count(DISTINCT prefixo),
            count(DISTINCT (prefixo, ts_posicao)) FILTER (ts_posicao IS NOT NULL), count(*)
        FROM (SELECT DISTINCT dt, real_date, cod_linha FROM used) d JOIN used u USING (cod_linha)
        WHERE u.real_date BETWEEN d.real_date - 6 AND d.real_date
        GROUP BY ALL
    """).fetchall()
    estimates = sorted(tuple(row.values()) for row in result.to_pylist())
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert (estimate[:2], estimate[4]) == (expected[:2], expected[4])
        assert estimate[2:4] == pytest.approx(expected[2:4], rel=0.05, abs=2)


def check_report_age(result: pa.Table, database: DuckDBPyConnection) -> None:
    ages_by_line = database.sql(f"""
        SELECT cod_linha, list(age)
        FROM (
            SELECT cod_linha, date_diff('second', ts_local, real_date + try_cast(hr AS TIME)) AS age
            FROM ({build_statement("timed_positions")})
            WHERE regexp_full_match(hr, '([01][0-9]|2[0-3]):[0-5][0-9]') AND hr[:2] = hh
        )
        WHERE cod_linha IS NOT NULL AND age IS NOT NULL
        GROUP BY ALL
    """).fetchall()
    rows = result.sort_by("cod_linha").to_pylist()
    for row, (line, ages) in zip(rows, sorted(ages_by_line), strict=True):
        assert (row["cod_linha"], row["n_reports"]) == (line, len(ages))
        assert row["max_age_s"] == max(ages)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_age_s"]
            assert estimate in ages
            assert fmean(age < estimate for age in ages) <= percentile / 100 + 0.005
            assert fmean(age <= estimate for age in ages) >= percentile / 100 - 0.005


def check_simplified_tracks(result: pa.Table, database: DuckDBPyConnection) -> None:
    fixes_sql = f"SELECT prefixo, ts_local, run_start, lat, lon FROM ({build_statement('run_fixes')})"
    assert_same_rows(
        result.drop_columns("kept"), database.sql(fixes_sql).to_arrow_table()
    )
    runs = database.from_arrow(result).aggregate(
        "list((lat, lon) ORDER BY ts_local), list(kept ORDER BY ts_local)",
        "prefixo, run_start",
    )
    for track, keep_mask in runs.fetchall():
        vertex_indices = [
            index for index, is_vertex in enumerate(keep_mask) if is_vertex
        ]
        assert keep_mask[0] and keep_mask[-1]
        for start, end in itertools.pairwise(vertex_indices):
            for dropped_point in track[start + 1 : end]:
                assert (
                    segment_distance_m(dropped_point, track[start], track[end]) <= 100
                )
        assert len(vertex_indices) == brute_force_min_vertices(track, 100)


def check_fleet_forecast(result: pa.Table, database: DuckDBPyConnection) -> None:
    expected = database.sql(f"""
        WITH observations AS (
            SELECT
                dt, hh, cod_linha, sentido, count(DISTINCT prefixo) AS frota_ativa,
                real_date > max(real_date) OVER () - 7 AS is_test
            FROM ({build_statement("timed_positions")})
            WHERE real_date IS NOT NULL AND cod_linha IS NOT NULL AND sentido IS NOT NULL
            GROUP BY dt, real_date, hh, cod_linha, sentido
        )
        SELECT
            * EXCLUDE (is_test),
            coalesce(
                avg(frota_ativa) FILTER (NOT is_test) OVER (PARTITION BY cod_linha),
                avg(frota_ativa) FILTER (NOT is_test) OVER (),
                0
            ) AS baseline_fleet
        FROM observations
        QUALIFY is_test
    """)
    assert_same_rows(result.drop_columns("predicted_fleet"), expected.to_arrow_table())
    _check_accuracy(result, "frota_ativa", "fleet", min_rows=500, max_error_ratio=0.9)


def check_travel_time_forecast(result: pa.Table, database: DuckDBPyConnection) -> None:
    expected = database.sql(f"""
        WITH visits AS ({build_statement("stop_visits")}), hops AS (
            SELECT
                a.prefixo, a.arrival_local AS start_local, a.cod_linha, a.sentido,
                a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
                date_diff('second', a.arrival_local, b.arrival_local) AS actual_s,
                b.arrival_local::DATE > max(b.arrival_local::DATE) OVER () - 7 AS is_test
            FROM visits a
            ASOF JOIN visits b ON a.prefixo = b.prefixo AND a.arrival_local < b.arrival_local
            WHERE a.cod_linha = b.cod_linha AND a.sentido = b.sentido AND a.stop_id <> b.stop_id
                AND actual_s <= 1800
        )
        SELECT
            * EXCLUDE (is_test),
            coalesce(avg(actual_s) FILTER (NOT is_test) OVER (), 0) AS baseline_s
        FROM hops
        QUALIFY is_test
    """)
    assert_same_rows(result.drop_columns("predicted_s"), expected.to_arrow_table())
    _check_accuracy(result, "actual_s", "s", min_rows=2_000, max_error_ratio=0.85)


def _check_accuracy(
    result: pa.Table, label_col: str, suffix: str, min_rows: int, max_error_ratio: float
) -> None:
    actual, predicted, baseline = (
        result[name].to_numpy()
        for name in (label_col, f"predicted_{suffix}", f"baseline_{suffix}")
    )
    assert all(0 <= value < math.inf for value in predicted)
    if result.num_rows >= min_rows:
        assert (
            abs(predicted - actual).mean()
            <= max_error_ratio * abs(baseline - actual).mean()
        )


def check_line_clusters(result: pa.Table, database: DuckDBPyConnection) -> None:
    shares = database.sql(f"""
        SELECT
            cod_linha,
            avg((periodo_dia = 'Madrugada')::INT) AS share_madrugada,
            avg((periodo_dia = 'Manhã')::INT) AS share_manha,
            avg((periodo_dia = 'Tarde')::INT) AS share_tarde,
            avg((periodo_dia = 'Noite')::INT) AS share_noite
        FROM (
            SELECT DISTINCT cod_linha, prefixo, dt, hh, periodo_dia
            FROM ({build_statement("enrich_positions")})
            WHERE cod_linha IS NOT NULL AND prefixo IS NOT NULL
        )
        GROUP BY ALL
    """).to_arrow_table()
    assert_same_rows(result.select(shares.column_names), shares)

    rows = result.to_pylist()
    points = [[row[name] for name in shares.column_names[1:]] for row in rows]
    points_by_cluster = {row["cluster"]: [] for row in rows}
    for row, point in zip(rows, points):
        points_by_cluster[row["cluster"]].append(point)
    centroids = {
        cluster: list(map(fmean, zip(*members)))
        for cluster, members in points_by_cluster.items()
    }
    assert set(centroids) <= set(range(4))
    for row, point in zip(rows, points):
        assert row["distance"] == pytest.approx(
            math.dist(point, centroids[row["cluster"]]), abs=1e-9
        )
        assert (
            row["distance"]
            <= min(math.dist(point, centroid) for centroid in centroids.values()) + 1e-9
        )
    global_centroid = list(map(fmean, zip(*points)))
    total_sum_of_squares = sum(
        math.dist(point, global_centroid) ** 2 for point in points
    )
    assert sum(row["distance"] ** 2 for row in rows) <= total_sum_of_squares / 2 + 1e-12


def check_run_matches(result: pa.Table, database: DuckDBPyConnection) -> None:
    run_columns = "prefixo, start_local, end_local, cod_linha, sentido, n_fixes"
    database.register("matches", result)
    assert_same_rows(
        database.sql(
            f"SELECT {run_columns} FROM matches WHERE status <> 'cancelled'"
        ).to_arrow_table(),
        database.sql(
            f"SELECT {run_columns} FROM ({build_statement('vehicle_runs')})"
        ).to_arrow_table(),
    )
    unscheduled_trips = database.sql(f"""
        WITH planned AS (
            FROM (SELECT DISTINCT trip_id, service_id, cod_linha, sentido
                  FROM ({build_statement("line_calls")}))
            JOIN ({build_statement("service_dates")}) USING (service_id)
        )
        FROM matches ANTI JOIN planned USING (trip_id, service_date, cod_linha, sentido)
        WHERE trip_id IS NOT NULL
    """)
    assert not unscheduled_trips.fetchall()

    rows = result.to_pylist()
    trip_counts = Counter(
        (row["trip_id"], row["service_date"]) for row in rows if row["service_date"]
    )
    assert set(trip_counts.values()) <= {1}
    for row in rows:
        assert (row["trip_id"] is not None) == (
            row["status"] in ("matched", "cancelled")
        )
        assert row["status"] != "matched" or abs(row["deviation_s"]) <= 1_800


def check_operated_timetable(result: pa.Table, database: DuckDBPyConnection) -> None:
    database.register("driven", result)
    scheduled_calls = database.sql(f"""
        SELECT
            service_date, trip_id, call_no, stop_id, route_id, prefixo,
            service_date + to_seconds(departure_s) AS scheduled_local
        FROM (SELECT service_date, trip_id, min(prefixo) AS prefixo FROM driven GROUP BY ALL)
        JOIN ({build_statement("timetable_calls")}) USING (trip_id)
    """).to_arrow_table()
    assert_same_rows(result.select(scheduled_calls.column_names), scheduled_calls)
    assert not database.sql(f"""
        FROM driven d ANTI JOIN ({build_statement("stop_visits")}) v
            ON d.prefixo = v.prefixo AND d.stop_id = v.stop_id
            AND actual_local IN (arrival_local, departure_local)
        WHERE source = 'observed'
        UNION ALL
        FROM driven
        WHERE (source = 'unknown') <> (actual_local IS NULL)
            OR delay_s IS DISTINCT FROM date_diff('second', scheduled_local, actual_local)
    """).fetchall()


def check_service_delivery(result: pa.Table, database: DuckDBPyConnection) -> None:
    rows = result.to_pylist()
    agencies = database.sql("SELECT agency_id FROM gtfs_routes").fetchall()
    assert len({(row["agency_id"], row["service_date"]) for row in rows}) == len(rows)
    for row in rows:
        assert row["agency_id"] is None or (row["agency_id"],) in agencies
        assert row["n_vehicles"] <= row["n_operated"] <= row["n_due"] > 0
        assert (row["delivered_share"] or 0) * row["due_km"] == pytest.approx(
            row["operated_km"]
        )


def check_line_shapes(result: pa.Table, database: DuckDBPyConnection) -> None:
    shapes = database.from_arrow(result).aggregate(
        "cod_linha, sentido, list(point_no ORDER BY point_no), list(distance_m ORDER BY point_no)"
    )
    operated_lines = (
        database.sql(build_statement("vehicle_runs"))
        .select("cod_linha, sentido")
        .fetchall()
    )
    for line, direction, point_numbers, distances in shapes.fetchall():
        assert (line, direction) in operated_lines
        assert point_numbers == list(range(1, len(point_numbers) + 1))
        assert distances[0] == 0 and distances == sorted(distances)
    assert all(
        abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180 for row in result.to_pylist()
    )


def check_tracker_scores(result: pa.Table, database: DuckDBPyConnection) -> None:
    report_counts = database.sql(
        "SELECT prefixo, count(*) AS n_reports FROM positions WHERE prefixo NOT NULL GROUP BY ALL"
    )
    assert_same_rows(
        result.select(["prefixo", "n_reports"]), report_counts.to_arrow_table()
    )
    scores = result["score"].to_pylist()
    for row in result.to_pylist():
        assert 0 <= row["score"] < math.inf
        assert row["rank"] == 1 + sum(score > row["score"] for score in scores)


PROPERTY_CHECKS = {
    "approx_weekly_fleet": check_weekly_fleet,
    "approx_report_age": check_report_age,
    "simplify_tracks": check_simplified_tracks,
    "fleet_forecast": check_fleet_forecast,
    "travel_time_forecast": check_travel_time_forecast,
    "line_profile_clusters": check_line_clusters,
    "match_runs_to_trips": check_run_matches,
    "operated_timetable": check_operated_timetable,
    "operator_service_delivery": check_service_delivery,
    "infer_line_shapes": check_line_shapes,
    "faulty_tracker_scores": check_tracker_scores,
}
