-- replaces: positions by bronze_to_positions
-- uses: valid_reports
SELECT prefixo, ts_local, cod_linha, sentido, lat, lon, count(*) OVER bus AS n_reports
FROM valid_reports
WINDOW bus AS (PARTITION BY prefixo)
QUALIFY row_number() OVER (bus ORDER BY ts_local DESC, cod_linha, sentido, lat, lon) = 1
