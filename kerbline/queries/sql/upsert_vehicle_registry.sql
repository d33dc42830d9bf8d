-- replaces: positions by old_and_new_positions
-- uses: timed_positions
SELECT
    prefixo,
    min(ts_local) OVER bus AS first_seen,
    ts_local AS last_seen,
    count(*) OVER bus AS n_reports,
    cod_linha, sentido, acessivel,
    CASE
        WHEN bool_and(is_new) OVER bus THEN 'inserted'
        WHEN bool_or(is_new) OVER bus THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM timed_positions
WHERE prefixo IS NOT NULL AND ts_local IS NOT NULL
WINDOW bus AS (PARTITION BY prefixo)
QUALIFY row_number() OVER (bus ORDER BY ts_local DESC, cod_linha, sentido, acessivel) = 1
