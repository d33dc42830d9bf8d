-- uses: load_stops
SELECT stop_id, stop_lat AS lat, stop_lon AS lon
FROM load_stops
WHERE stop_id IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY stop_lat, stop_lon) = 1
