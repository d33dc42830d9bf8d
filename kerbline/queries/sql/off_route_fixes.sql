-- uses: clean_fixes, line_calls, stop_points
WITH segments AS (
    SELECT DISTINCT
        cod_linha, lat, lon, lead(lat) OVER trip AS next_lat, lead(lon) OVER trip AS next_lon
    FROM line_calls JOIN stop_points USING (stop_id)
    WINDOW trip AS (PARTITION BY cod_linha, trip_id ORDER BY call_no)
    QUALIFY next_lat IS NOT NULL
), flat AS (
    SELECT
        prefixo, ts_local, cod_linha, f.lat, f.lon,
        (s.lon - f.lon) * 111195 * cos(radians(f.lat)) AS x1,
        (s.lat - f.lat) * 111195 AS y1,
        (next_lon - f.lon) * 111195 * cos(radians(f.lat)) AS x2,
        (next_lat - f.lat) * 111195 AS y2
    FROM clean_fixes f JOIN segments s USING (cod_linha)
)
SELECT
    prefixo, ts_local, cod_linha, lat, lon,
    min(CASE
        WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN sqrt(x1 * x1 + y1 * y1)
        WHEN x2 * (x2 - x1) + y2 * (y2 - y1) <= 0 THEN sqrt(x2 * x2 + y2 * y2)
        ELSE abs(x1 * y2 - x2 * y1) / sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))
    END) AS distance_m
FROM flat
GROUP BY ALL
HAVING distance_m > 200
