WITH days AS (
    SELECT
        *,
        unnest(generate_series(
            try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY
        ))::DATE AS service_date
    FROM gtfs_calendar
    WHERE regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')
)
SELECT DISTINCT service_id, service_date
FROM days
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
