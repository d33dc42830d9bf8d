-- uses: calls_of_the_day, terminal_bays
WITH RECURSIVE reached(stop_id, second) AS (
    SELECT stop_id, 25200::BIGINT FROM terminal_bays
    UNION
    SELECT b.stop_id, min(b.departure_s)
    FROM reached r
    JOIN calls_of_the_day a ON a.stop_id = r.stop_id AND r.second <= a.departure_s
    JOIN calls_of_the_day b
        ON b.trip_id = a.trip_id AND a.call_no < b.call_no AND a.departure_s <= b.departure_s
    GROUP BY b.stop_id
)
SELECT stop_id, min(second) AS arrival_s, min(second) - 25200 AS travel_s
FROM reached
GROUP BY stop_id
