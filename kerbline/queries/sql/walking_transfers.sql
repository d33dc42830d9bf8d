-- uses: stop_points
SELECT
    a.stop_id AS stop_a, b.stop_id AS stop_b,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_m
FROM stop_points a JOIN stop_points b ON a.stop_id < b.stop_id
WHERE round(distance_m, 3) <= 300
