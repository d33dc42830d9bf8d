-- uses: valid_reports
SELECT
    prefixo, ts_local, dt, hh, hr, cod_linha, sentido, lat, lon, count(*) OVER fix AS n_reports
FROM valid_reports
WINDOW fix AS (PARTITION BY prefixo, ts_local)
QUALIFY row_number() OVER (fix ORDER BY dt, hh, hr, cod_linha, sentido, lat, lon) = 1
