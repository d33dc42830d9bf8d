-- uses: vehicle_moves
WITH still AS (
    SELECT
        *,
        start_local IS DISTINCT FROM lag(end_local) OVER (PARTITION BY prefixo ORDER BY end_local)
            AS opens
    FROM vehicle_moves
    WHERE distance_m <= 50
), chains AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY prefixo ORDER BY end_local) AS chain
    FROM still
)
SELECT
    prefixo,
    min(start_local) AS start_local,
    max(end_local) AS end_local,
    sum(c.duration_s)::BIGINT AS duration_s,
    count(*) AS n_moves,
    last(cod_linha ORDER BY c.end_local) AS cod_linha,
    last(lat ORDER BY c.end_local) AS lat,
    last(lon ORDER BY c.end_local) AS lon
FROM chains c
GROUP BY prefixo, chain
HAVING sum(c.duration_s) >= 600
