WITH trips AS (
    FROM gtfs_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY route_id, service_id, direction_id) = 1
), timed AS (
    SELECT
        trip_id, stop_sequence, stop_id,
        regexp_extract(departure_time, '^ *(\d\d?):([0-5]\d):([0-5]\d) *$', ['h', 'm', 's']) AS t,
        try_cast(t['h'] AS BIGINT) * 3600 + try_cast(t['m'] AS BIGINT) * 60
            + try_cast(t['s'] AS BIGINT) AS listed_s
    FROM gtfs_stop_times
    WHERE stop_id IS NOT NULL AND stop_sequence IS NOT NULL
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS call_no
    FROM timed
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY listed_s, stop_id) = 1
), anchors AS (
    FROM numbered WHERE listed_s IS NOT NULL
)
SELECT
    c.trip_id, c.call_no, c.stop_sequence, c.stop_id, route_id, service_id, direction_id,
    coalesce(
        c.listed_s,
        a.listed_s + floor(
            (b.listed_s - a.listed_s) * (c.call_no - a.call_no) / (b.call_no - a.call_no)
        )::BIGINT
    ) AS departure_s,
    c.listed_s IS NULL AND departure_s IS NOT NULL AS interpolated
FROM numbered c
JOIN trips ON trips.trip_id = c.trip_id
ASOF LEFT JOIN anchors a ON a.trip_id = c.trip_id AND c.call_no > a.call_no
ASOF LEFT JOIN anchors b ON b.trip_id = c.trip_id AND c.call_no < b.call_no
