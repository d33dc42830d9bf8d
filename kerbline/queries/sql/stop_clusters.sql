-- replaces: links by kerb_links
-- uses: smallest_connected, stop_points
SELECT
    stop_id, root AS cluster_id,
    count(*) OVER area AS n_stops,
    avg(lat) OVER area AS centre_lat,
    avg(lon) OVER area AS centre_lon
FROM smallest_connected JOIN stop_points USING (stop_id)
WINDOW area AS (PARTITION BY root)
