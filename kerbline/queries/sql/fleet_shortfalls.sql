-- uses: timed_positions
WITH seen AS (
    SELECT
        dt, hh, cod_linha,
        CASE dayofweek(real_date) WHEN 0 THEN 'Domingo' WHEN 6 THEN 'Sábado' ELSE 'Dia útil' END
            AS tipo_dia,
        count(DISTINCT prefixo) AS buses
    FROM timed_positions
    WHERE real_date IS NOT NULL
    GROUP BY ALL
), fleets AS (
    SELECT dt, hh, cod_linha, tipo_dia, coalesce(buses, 0) AS frota_ativa
    FROM (SELECT DISTINCT dt, hh, tipo_dia FROM seen)
    CROSS JOIN (SELECT DISTINCT cod_linha FROM seen WHERE cod_linha IS NOT NULL)
    LEFT JOIN seen USING (dt, hh, tipo_dia, cod_linha)
)
SELECT *, median(frota_ativa) OVER peers AS usual_fleet, count(*) OVER peers AS n_days
FROM fleets
WINDOW peers AS (PARTITION BY cod_linha, hh, tipo_dia)
QUALIFY n_days >= 4 AND usual_fleet > 0 AND frota_ativa <= usual_fleet / 2
