-- replaces: positions by bronze_to_positions
-- uses: timed_positions
WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 3 MINUTE, ts_local) - to_minutes(unnest([0, 3, 6, 9, 12]))
            AS window_start,
        cod_linha, prefixo
    FROM timed_positions
    WHERE cod_linha IS NOT NULL AND prefixo IS NOT NULL AND ts_local IS NOT NULL
)
SELECT
    window_start, window_start + INTERVAL 15 MINUTE AS window_end, cod_linha,
    count(DISTINCT prefixo) AS frota_ativa,
    count(*) AS qtd_registros
FROM windowed
GROUP BY ALL
