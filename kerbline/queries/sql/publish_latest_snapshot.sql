-- uses: snapshot_catalog
SELECT file_path, dt, hh, modified_at, payload
FROM snapshot_catalog JOIN snapshot_files USING (file_path, modified_at)
ORDER BY modified_at DESC, file_path DESC
LIMIT 1
