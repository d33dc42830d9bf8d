-- uses: timed_positions
SELECT
    dt, cod_linha,
    count(*) AS n_rows,
    count(*) - count(prefixo) AS n_no_vehicle,
    count(*) - count(ts_local) AS n_no_time,
    count(*) FILTER (NOT located) AS n_bad_coordinates,
    count(*) FILTER (strftime(ts_local, '%Y-%m-%d') <> dt OR strftime(ts_local, '%H') <> hh)
        AS n_off_hour,
    count(ts_local || prefixo) - count(DISTINCT ts_local || prefixo) AS n_repeats
FROM timed_positions
GROUP BY ALL
