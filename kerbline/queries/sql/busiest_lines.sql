-- uses: enrich_positions
WITH lines AS (
    SELECT tipo_dia, periodo_dia, cod_linha, count(DISTINCT (prefixo, dt, hh)) AS vehicle_hours
    FROM enrich_positions
    WHERE cod_linha IS NOT NULL AND prefixo IS NOT NULL AND tipo_dia <> 'Desconhecido'
    GROUP BY ALL
)
SELECT
    tipo_dia, periodo_dia,
    row_number() OVER (period ORDER BY vehicle_hours DESC, cod_linha) AS place,
    cod_linha, vehicle_hours,
    vehicle_hours / sum(vehicle_hours) OVER period AS share
FROM lines
WINDOW period AS (PARTITION BY tipo_dia, periodo_dia)
QUALIFY place <= 20
