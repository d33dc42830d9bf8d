-- uses: timetable_calls, stop_points
WITH located AS (
    FROM timetable_calls JOIN stop_points USING (stop_id)
), lengths AS (
    SELECT
        b.trip_id AS first_trip_id,
        sum(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )))) AS metres
    FROM located b ASOF JOIN located a ON a.trip_id = b.trip_id AND b.call_no > a.call_no
    GROUP BY ALL
), trips AS (
    SELECT trip_id, route_id, direction_id, list(stop_id ORDER BY call_no) AS stop_ids
    FROM timetable_calls
    GROUP BY ALL
), patterns AS (
    SELECT route_id, direction_id, stop_ids, count(*) AS n_trips, min(trip_id) AS first_trip_id
    FROM trips
    GROUP BY ALL
)
SELECT
    route_id, direction_id,
    row_number() OVER (PARTITION BY route_id, direction_id ORDER BY n_trips DESC, first_trip_id)
        AS pattern_no,
    stop_ids, len(stop_ids) AS n_stops, n_trips, first_trip_id, coalesce(metres, 0) AS length_m
FROM patterns LEFT JOIN lengths USING (first_trip_id)
