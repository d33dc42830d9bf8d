-- uses: stream_vehicle_state, snapshot_catalog, route_patterns, timetable_calls, stop_points
WITH main AS (
    SELECT
        route_short_name AS cod_linha, direction_id + 1 AS sentido,
        first(first_trip_id ORDER BY n_trips DESC, first_trip_id) AS trip_id
    FROM route_patterns JOIN gtfs_routes USING (route_id)
    GROUP BY ALL
), calls AS (
    FROM main JOIN timetable_calls USING (trip_id) JOIN stop_points USING (stop_id)
    WHERE departure_s IS NOT NULL
), placed AS (
    SELECT
        prefixo, ts_local, cod_linha, sentido, call_no AS at_no, departure_s AS at_s,
        (SELECT max(collected_at) FROM snapshot_catalog) AS present,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(c.lat - b.lat) / 2), 2)
            + cos(radians(b.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - b.lon) / 2), 2)
        ))), 3) AS metres
    FROM stream_vehicle_state b JOIN calls c USING (cod_linha, sentido)
    QUALIFY row_number() OVER (PARTITION BY prefixo ORDER BY metres, call_no) = 1
), coming AS (
    SELECT *, ts_local + to_seconds(departure_s - at_s) AS due
    FROM placed JOIN calls USING (cod_linha, sentido)
    WHERE metres <= 1000 AND abs(date_diff('second', ts_local, present)) <= 600
        AND call_no > at_no AND due >= present
)
SELECT
    stop_id, cod_linha, sentido, min(due) AS expected_local,
    first(prefixo ORDER BY due, prefixo) AS prefixo, count(DISTINCT prefixo) AS n_buses
FROM coming
GROUP BY ALL
