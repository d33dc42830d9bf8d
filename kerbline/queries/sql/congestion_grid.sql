-- uses: vehicle_moves
WITH placed AS (
    SELECT
        prefixo, distance_m, duration_s,
        floor(lat * 200)::BIGINT AS cell_y,
        floor(lon * 200)::BIGINT AS cell_x,
        hour(end_local) AS local_hour
    FROM vehicle_moves
    WHERE plausible
), cells AS (
    SELECT cell_y, cell_x, 3.6 * sum(distance_m) / sum(duration_s) AS overall_kmh
    FROM placed
    GROUP BY ALL
)
SELECT
    cell_y, cell_x, local_hour,
    count(*) AS n_moves,
    count(DISTINCT prefixo) AS n_vehicles,
    3.6 * sum(distance_m) / sum(duration_s) AS speed_kmh,
    speed_kmh / nullif(overall_kmh, 0) AS speed_ratio
FROM placed JOIN cells USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, local_hour, overall_kmh
