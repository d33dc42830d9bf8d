-- uses: timed_positions, day_periods
SELECT
    p.* EXCLUDE (hr, real_date, located),
    substr(ts_local::VARCHAR, 12, 5) AS minuto_local,
    dayofweek(ts_local)::VARCHAR AS dia_semana_num,
    coalesce(
        ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado']
            [dayofweek(ts_local) + 1],
        'Desconhecido'
    ) AS dia_semana,
    if(isodow(ts_local) <= 5, 'Dia útil', dia_semana) AS tipo_dia,
    coalesce(periodo_dia, 'Madrugada') AS periodo_dia
FROM timed_positions p
LEFT JOIN day_periods ON try_cast(hh AS INTEGER) BETWEEN first_hour AND last_hour
