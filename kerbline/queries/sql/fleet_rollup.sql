WITH levels(level, dt, hh, cod_linha, line, prefixo) AS (
    SELECT 'hour', dt, hh, NULL, cod_linha, prefixo FROM positions
    UNION ALL SELECT 'day', dt, NULL, NULL, cod_linha, prefixo FROM positions
    UNION ALL SELECT 'network', NULL, NULL, NULL, cod_linha, prefixo FROM positions
    UNION ALL SELECT 'line', NULL, NULL, cod_linha, cod_linha, prefixo FROM positions
    UNION ALL SELECT 'line_day', dt, NULL, cod_linha, cod_linha, prefixo FROM positions
)
SELECT
    level, dt, hh, cod_linha,
    count(DISTINCT prefixo) AS frota_ativa,
    count(DISTINCT line) AS n_lines,
    count(*) AS qtd_registros
FROM levels
GROUP BY ALL
