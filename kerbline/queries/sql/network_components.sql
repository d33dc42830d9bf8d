-- replaces: links by trip_links
-- uses: smallest_connected, timetable_calls
WITH components AS (
    SELECT root, count(DISTINCT stop_id) AS n_stops, count(DISTINCT route_id) AS n_routes
    FROM smallest_connected JOIN timetable_calls USING (stop_id)
    GROUP BY root
)
SELECT stop_id, root AS component_id, n_stops, n_routes
FROM smallest_connected JOIN components USING (root)
