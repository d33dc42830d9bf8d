-- replaces: coordinates by stop_coordinates
-- uses: stop_points, nearest_addresses, calls_of_the_day
SELECT
    endereco_uf, endereco_cidade, endereco_bairro,
    count(DISTINCT s.stop_id) AS n_stops,
    count(DISTINCT c.stop_id) AS n_served_stops,
    count(departure_s) AS n_departures,
    count(DISTINCT trip_id) AS n_trips,
    count(DISTINCT route_id) AS n_routes
FROM stop_points s
LEFT JOIN nearest_addresses USING (lat, lon)
LEFT JOIN (FROM calls_of_the_day WHERE is_departure) c ON c.stop_id = s.stop_id
GROUP BY ALL
