-- uses: clean_fixes, line_calls, stop_points
WITH served AS (
    SELECT DISTINCT cod_linha, sentido, stop_id, lat, lon
    FROM line_calls JOIN stop_points USING (stop_id)
), distances AS (
    SELECT
        prefixo, ts_local, stop_id,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(s.lat - f.lat) / 2), 2)
            + cos(radians(f.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - f.lon) / 2), 2)
        ))), 3) AS metres
    FROM clean_fixes f JOIN served s USING (cod_linha, sentido)
), nearest AS (
    SELECT prefixo, ts_local, first(stop_id ORDER BY metres, stop_id) AS stop_id
    FROM distances
    WHERE metres <= 150
    GROUP BY ALL
), steps AS (
    SELECT
        *,
        (
            lag(stop_id) OVER bus = stop_id AND lag(cod_linha) OVER bus = cod_linha
            AND lag(sentido) OVER bus = sentido
            AND date_diff('second', lag(ts_local) OVER bus, ts_local) <= 600
        ) IS NOT TRUE AS opens
    FROM clean_fixes LEFT JOIN nearest USING (prefixo, ts_local)
    WINDOW bus AS (PARTITION BY prefixo ORDER BY ts_local)
), visits AS (
    SELECT
        *,
        max(ts_local) FILTER (opens) OVER (PARTITION BY prefixo ORDER BY ts_local) AS arrival_local
    FROM steps
)
SELECT
    prefixo, arrival_local, max(ts_local) AS departure_local, cod_linha, sentido, stop_id,
    count(*) AS n_fixes
FROM visits
WHERE stop_id IS NOT NULL
GROUP BY ALL
