-- uses: vehicle_moves, day_periods
SELECT
    cod_linha, sentido,
    CASE dayofweek(end_local) WHEN 0 THEN 'Domingo' WHEN 6 THEN 'Sábado' ELSE 'Dia útil' END
        AS tipo_dia,
    periodo_dia,
    count(*) AS n_moves,
    sum(distance_m) / 1000 AS distance_km,
    3.6 * sum(distance_m) / sum(duration_s) AS speed_kmh,
    median(m.speed_kmh) AS median_kmh
FROM vehicle_moves m JOIN day_periods ON hour(end_local) BETWEEN first_hour AND last_hour
WHERE plausible AND cod_linha IS NOT NULL AND sentido IS NOT NULL
GROUP BY ALL
