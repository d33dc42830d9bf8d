-- uses: clean_fixes
SELECT
    b.prefixo, a.ts_local AS start_local, b.ts_local AS end_local,
    b.cod_linha, b.sentido, b.lat, b.lon,
    date_diff('second', a.ts_local, b.ts_local) AS duration_s,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_m,
    3.6 * distance_m / duration_s AS speed_kmh,
    speed_kmh <= 120 AS plausible
FROM clean_fixes b ASOF JOIN clean_fixes a ON a.prefixo = b.prefixo AND b.ts_local > a.ts_local
WHERE duration_s <= 600
