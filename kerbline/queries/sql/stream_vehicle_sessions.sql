-- replaces: positions by bronze_to_positions
-- uses: timed_positions
WITH steps AS (
    SELECT prefixo, ts_local, date_diff('second', lag(ts_local) OVER bus, ts_local) AS quiet_s
    FROM timed_positions
    WHERE prefixo IS NOT NULL AND ts_local IS NOT NULL
    WINDOW bus AS (PARTITION BY prefixo ORDER BY ts_local)
), numbered AS (
    SELECT
        *, count(*) FILTER (quiet_s >= 600) OVER (PARTITION BY prefixo ORDER BY ts_local) AS spell
    FROM steps
)
SELECT
    prefixo,
    min(ts_local) AS start_local,
    max(ts_local) AS end_local,
    count(*) AS n_reports,
    max(quiet_s) FILTER (quiet_s >= 600) AS silence_before_s
FROM numbered
GROUP BY prefixo, spell
