-- uses: load_stops
SELECT DISTINCT stop_lat AS lat, stop_lon AS lon FROM load_stops
