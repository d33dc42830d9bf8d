-- uses: walking_transfers, stop_points
SELECT stop_a AS a, stop_b AS b FROM walking_transfers WHERE round(distance_m, 3) <= 50
UNION ALL
SELECT stop_id, stop_id FROM stop_points
