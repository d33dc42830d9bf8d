-- replaces: positions by bronze_to_positions
-- uses: valid_reports, stop_points
SELECT
    stop_id,
    time_bucket(INTERVAL 15 MINUTE, ts_local) AS window_start,
    count(DISTINCT prefixo) AS n_vehicles,
    count(DISTINCT cod_linha) AS n_lines,
    count(*) AS n_reports
FROM valid_reports r, stop_points s
WHERE stop_id IN (SELECT stop_id FROM gtfs_stops WHERE location_type = 1)
    AND round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(s.lat - r.lat) / 2), 2)
        + cos(radians(r.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - r.lon) / 2), 2)
    ))), 3) <= 150
GROUP BY ALL
