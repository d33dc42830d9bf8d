SELECT
    dt, hh, cod_linha, sentido,
    count(DISTINCT prefixo) AS frota_ativa,
    count(DISTINCT prefixo) FILTER (acessivel) AS n_accessible,
    frota_ativa - count(DISTINCT prefixo) FILTER (acessivel IS NOT NULL) AS n_unknown,
    n_accessible / nullif(frota_ativa - n_unknown, 0) AS accessible_share
FROM positions
WHERE prefixo IS NOT NULL
GROUP BY dt, hh, cod_linha, sentido
