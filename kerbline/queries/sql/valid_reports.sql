-- uses: timed_positions
SELECT * FROM timed_positions WHERE prefixo IS NOT NULL AND ts_local IS NOT NULL AND located
