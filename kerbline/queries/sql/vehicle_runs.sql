-- uses: run_fixes
SELECT
    prefixo, run_start AS start_local, max(ts_local) AS end_local, cod_linha, sentido,
    count(*) AS n_fixes,
    date_diff('second', run_start, max(ts_local)) AS duration_s,
    coalesce(sum(step_m) FILTER (NOT opens AND 3.6 * step_m / step_s <= 120), 0) AS distance_m
FROM run_fixes
GROUP BY prefixo, run_start, cod_linha, sentido
