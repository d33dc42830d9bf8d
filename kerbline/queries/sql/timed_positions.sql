SELECT
    *,
    CASE
        WHEN regexp_full_match(ts_posicao, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(ts_posicao, '%Y-%m-%dT%H:%M:%SZ')
    END AS ts_utc,
    ts_utc - INTERVAL 3 HOUR AS ts_local,
    CASE WHEN regexp_full_match(dt, '\d{4}-\d\d-\d\d') THEN try_cast(dt AS DATE) END AS real_date,
    coalesce(
        lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false
    ) AS located
FROM positions
