-- uses: timetable_calls, terminal_bays
WITH RECURSIVE rides AS MATERIALIZED (
    SELECT DISTINCT a.stop_id AS from_id, b.stop_id AS to_id
    FROM timetable_calls a JOIN timetable_calls b ON a.trip_id = b.trip_id AND a.call_no < b.call_no
), reached(stop_id, n_rides, origin_stop_id) USING KEY (stop_id) AS (
    SELECT stop_id, 0::BIGINT, stop_id FROM terminal_bays
    UNION ALL
    SELECT to_id, min(n_rides) + 1, min(origin_stop_id)
    FROM reached JOIN rides ON from_id = stop_id
    WHERE to_id NOT IN (SELECT stop_id FROM recurring.reached)
    GROUP BY to_id
)
SELECT * FROM (SELECT DISTINCT stop_id FROM timetable_calls) LEFT JOIN reached USING (stop_id)
