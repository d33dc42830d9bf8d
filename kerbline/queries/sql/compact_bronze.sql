-- uses: snapshot_triage
SELECT
    dt, hh,
    count(*) AS n_documents,
    sum(strlen(payload))::BIGINT AS payload_bytes,
    max(modified_at) AS newest_modified,
    sum(n_positions)::BIGINT AS n_positions
FROM snapshot_triage JOIN snapshot_files USING (file_path)
WHERE status <> 'not_json' AND dt IS NOT NULL AND hh IS NOT NULL
GROUP BY ALL
