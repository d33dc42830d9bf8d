-- uses: timetable_calls
WITH spans AS (
    SELECT trip_id, route_id, service_id, min(departure_s) AS from_s, max(departure_s) AS to_s
    FROM timetable_calls
    GROUP BY ALL
    HAVING from_s < to_s
), at_starts AS (
    SELECT a.*, count(*) AS under_way
    FROM spans a JOIN spans b
        ON a.route_id IS NOT DISTINCT FROM b.route_id
        AND a.service_id IS NOT DISTINCT FROM b.service_id
        AND b.from_s <= a.from_s AND a.from_s < b.to_s
    GROUP BY ALL
)
SELECT
    route_id, service_id,
    count(*) AS n_trips,
    sum(to_s - from_s)::BIGINT AS service_s,
    max(under_way) AS peak_trips,
    first(from_s ORDER BY under_way DESC, from_s) AS peak_at_s
FROM at_starts
GROUP BY ALL
