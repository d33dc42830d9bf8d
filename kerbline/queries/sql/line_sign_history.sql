WITH counted AS (
    SELECT cod_linha, sentido, dt, letreiro_origem, letreiro_destino, count(*) AS n
    FROM positions
    WHERE cod_linha IS NOT NULL AND sentido IS NOT NULL
        AND letreiro_origem IS NOT NULL AND letreiro_destino IS NOT NULL
    GROUP BY ALL
), days AS (
    FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY cod_linha, sentido, dt ORDER BY n DESC, letreiro_origem, letreiro_destino
    ) = 1
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY cod_linha, sentido ORDER BY dt) - row_number() OVER (
            PARTITION BY cod_linha, sentido, letreiro_origem, letreiro_destino ORDER BY dt
        ) AS island
    FROM days
)
SELECT
    cod_linha, sentido,
    row_number() OVER line AS version,
    letreiro_origem, letreiro_destino,
    min(dt) AS valid_from,
    lead(min(dt)) OVER line AS valid_to,
    count(*) AS n_days
FROM islands
GROUP BY cod_linha, sentido, letreiro_origem, letreiro_destino, island
WINDOW line AS (PARTITION BY cod_linha, sentido ORDER BY min(dt))
