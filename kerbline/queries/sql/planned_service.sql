-- uses: trip_departures
SELECT
    route_id, route_short_name, route_long_name, route_type, direction_id, tipo_dia, hh,
    count(*) AS qtd_viagens_planejadas,
    60 / count(*) AS headway_medio_min
FROM trip_departures
WHERE hh IS NOT NULL
GROUP BY ALL
