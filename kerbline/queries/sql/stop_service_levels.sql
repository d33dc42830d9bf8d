-- uses: calls_of_the_day
WITH departures AS (
    SELECT *, departure_s - lag(departure_s) OVER (PARTITION BY stop_id ORDER BY departure_s) AS gap
    FROM calls_of_the_day
    WHERE is_departure
)
SELECT
    stop_id,
    count(departure_s) AS n_departures,
    count(DISTINCT route_id) AS n_routes,
    min(departure_s) AS first_departure_s,
    max(departure_s) AS last_departure_s,
    max(gap) AS max_gap_s
FROM (SELECT DISTINCT stop_id FROM gtfs_stops WHERE stop_id IS NOT NULL)
LEFT JOIN departures USING (stop_id)
GROUP BY ALL
