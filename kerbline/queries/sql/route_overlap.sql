-- uses: timetable_calls
WITH routes AS (
    SELECT route_id, list(DISTINCT stop_id) AS stops FROM timetable_calls GROUP BY route_id
)
SELECT
    a.route_id AS route_a, b.route_id AS route_b,
    len(a.stops) AS n_stops_a, len(b.stops) AS n_stops_b,
    len(list_intersect(a.stops, b.stops)) AS n_shared,
    n_shared / len(list_distinct(a.stops || b.stops)) AS jaccard,
    n_shared / least(n_stops_a, n_stops_b) AS containment
FROM routes a JOIN routes b ON a.route_id < b.route_id
WHERE n_shared >= 3
