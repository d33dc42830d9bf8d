-- uses: clean_fixes, vehicle_moves
SELECT
    f.prefixo,
    ts_local::DATE AS local_date,
    count(*) AS n_fixes,
    min(ts_local) AS first_local,
    max(ts_local) AS last_local,
    count(DISTINCT f.cod_linha) AS n_lines,
    coalesce(sum(distance_m) FILTER (plausible), 0) / 1000 AS distance_km,
    coalesce(sum(duration_s) FILTER (plausible), 0)::BIGINT AS tracked_s,
    count(*) FILTER (NOT plausible) AS n_jumps
FROM clean_fixes f LEFT JOIN vehicle_moves m ON m.prefixo = f.prefixo AND end_local = ts_local
GROUP BY ALL
