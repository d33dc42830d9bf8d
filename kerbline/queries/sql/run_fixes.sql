-- uses: clean_fixes
WITH on_line AS (
    FROM clean_fixes WHERE cod_linha IS NOT NULL AND sentido IS NOT NULL
), steps AS (
    SELECT
        b.*,
        date_diff('second', a.ts_local, b.ts_local) AS step_s,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) AS step_m,
        (step_s <= 600 AND a.cod_linha = b.cod_linha AND a.sentido = b.sentido) IS NOT TRUE AS opens
    FROM on_line b ASOF LEFT JOIN on_line a ON a.prefixo = b.prefixo AND b.ts_local > a.ts_local
)
SELECT *, max(ts_local) FILTER (opens) OVER (PARTITION BY prefixo ORDER BY ts_local) AS run_start
FROM steps
