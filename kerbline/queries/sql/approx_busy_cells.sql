-- uses: timed_positions
SELECT
    floor(lat * 200)::BIGINT AS cell_y,
    floor(lon * 200)::BIGINT AS cell_x,
    count(*) AS est_rows,
    (sum(count(*)) OVER ())::BIGINT AS n_total
FROM timed_positions
WHERE located
GROUP BY cell_y, cell_x
QUALIFY est_rows * 1000 >= n_total
