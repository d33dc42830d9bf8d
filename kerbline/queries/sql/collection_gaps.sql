-- uses: snapshot_catalog, snapshot_triage
WITH steps AS (
    SELECT
        feed,
        lag(collected_at) OVER (PARTITION BY feed ORDER BY collected_at) AS gap_start,
        collected_at AS gap_end
    FROM snapshot_catalog JOIN snapshot_triage USING (file_path)
    WHERE feed IS NOT NULL AND status IN ('ok', 'no_vehicles')
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_s, (gap_s + 60) // 120 - 1 AS missed_polls
FROM steps
WHERE gap_s >= 180
