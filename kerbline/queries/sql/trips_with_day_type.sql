WITH departures AS (
    SELECT trip_id, first(departure_time ORDER BY stop_sequence, departure_time) AS departure_time
    FROM gtfs_stop_times
    WHERE trip_id <> '' AND departure_time <> ''
    GROUP BY trip_id
), services AS (
    SELECT
        service_id,
        CASE concat_ws(' ', monday, tuesday, wednesday, thursday, friday, saturday, sunday)
            WHEN '1 1 1 1 1 0 0' THEN 'Dia útil'
            WHEN '0 0 0 0 0 1 0' THEN 'Sábado'
            WHEN '0 0 0 0 0 0 1' THEN 'Domingo'
            ELSE 'Outro'
        END AS tipo_dia
    FROM gtfs_calendar
)
SELECT
    nullif(t.trip_id, '') AS trip_id,
    nullif(t.route_id, '') AS route_id,
    nullif(t.service_id, '') AS service_id,
    direction_id, departure_time,
    (try_cast(regexp_extract(departure_time, '^ *([+-]?\d+) *:', 1) AS BIGINT) % 24 + 24) % 24
        AS hh,
    tipo_dia
FROM gtfs_trips t
LEFT JOIN departures d ON t.trip_id = d.trip_id
LEFT JOIN services s ON coalesce(t.service_id, '') = coalesce(s.service_id, '')
