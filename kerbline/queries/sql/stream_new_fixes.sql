-- replaces: positions by bronze_to_positions
-- uses: valid_reports
SELECT DISTINCT prefixo, ts_local, lat, lon FROM valid_reports
