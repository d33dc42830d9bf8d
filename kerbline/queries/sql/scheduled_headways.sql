-- uses: timetable_calls
WITH starts AS (
    SELECT trip_id, route_id, direction_id, service_id, arg_min(departure_s, call_no) AS start_s
    FROM timetable_calls
    WHERE departure_s IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, start_s - lag(start_s) OVER service AS gap_s
    FROM starts
    WINDOW service AS (PARTITION BY route_id, direction_id, service_id ORDER BY start_s)
)
SELECT
    route_id, direction_id, service_id,
    start_s // 3600 AS service_hour,
    count(*) AS n_trips,
    min(start_s) AS first_start_s,
    max(start_s) AS last_start_s,
    min(gap_s) AS min_gap_s,
    avg(gap_s) AS mean_gap_s,
    max(gap_s) AS max_gap_s
FROM gaps
GROUP BY ALL
