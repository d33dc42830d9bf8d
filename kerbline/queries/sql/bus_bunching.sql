-- uses: clean_fixes
WITH bunched AS (
    SELECT DISTINCT a.prefixo, a.ts_local, true AS is_bunched
    FROM clean_fixes a JOIN clean_fixes b USING (dt, hh, hr, cod_linha, sentido)
    WHERE a.prefixo <> b.prefixo AND round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))), 3) <= 200
)
SELECT
    dt, hh, cod_linha, sentido,
    count(*) AS n_fixes,
    count(is_bunched) AS n_bunched,
    count(DISTINCT prefixo) FILTER (is_bunched) AS n_bunched_vehicles,
    count(is_bunched) / count(*) AS bunched_share
FROM clean_fixes LEFT JOIN bunched USING (prefixo, ts_local)
WHERE hr IS NOT NULL AND cod_linha IS NOT NULL AND sentido IS NOT NULL
GROUP BY ALL
