-- uses: timed_positions
WITH fleets AS (
    SELECT dt, real_date, hh, cod_linha, sentido, count(DISTINCT prefixo) AS frota_ativa
    FROM timed_positions
    WHERE real_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        f.dt, f.hh, f.cod_linha, f.sentido, f.frota_ativa,
        max(CASE
            WHEN e.cod_linha = f.cod_linha AND e.sentido = f.sentido THEN e.frota_ativa
            WHEN e.dt IS NOT NULL THEN 0
        END) AS previous_fleet
    FROM fleets f LEFT JOIN fleets e ON e.real_date = f.real_date - 7 AND e.hh = f.hh
    WHERE f.cod_linha IS NOT NULL AND f.sentido IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    frota_ativa - previous_fleet AS difference,
    difference / nullif(previous_fleet, 0) AS growth
FROM compared
