-- uses: stop_points, timetable_calls
WITH places AS (
    FROM gazetteer WHERE abs(lat) <= 90 AND abs(lon) <= 180
), served AS (
    SELECT DISTINCT stop_id, route_id, lat, lon
    FROM timetable_calls JOIN stop_points USING (stop_id)
), in_reach AS (
    SELECT
        place_id, stop_id, route_id,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(s.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)
        ))) AS metres
    FROM places p, served s
    WHERE round(metres, 3) <= 500
)
SELECT
    place_id,
    first(stop_id ORDER BY round(metres, 3), stop_id) AS nearest_stop_id,
    first(metres ORDER BY round(metres, 3), stop_id) AS distance_m,
    count(DISTINCT stop_id) AS n_stops,
    count(DISTINCT route_id) AS n_routes
FROM places LEFT JOIN in_reach USING (place_id)
GROUP BY ALL
