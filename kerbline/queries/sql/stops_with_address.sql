-- replaces: coordinates by stop_coordinates
-- uses: load_stops, nearest_addresses
SELECT * EXCLUDE (lat, lon)
FROM load_stops LEFT JOIN nearest_addresses ON stop_lat = lat AND stop_lon = lon
