-- uses: land_snapshots
SELECT file_path, payload FROM snapshot_files
UNION ALL
SELECT format('dt={}/hh={}/poll {}.json', dt, hh, poll_id), payload FROM land_snapshots
