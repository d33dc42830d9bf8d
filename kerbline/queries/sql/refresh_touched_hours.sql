-- replaces: snapshot_files by files_and_landed_polls
-- replaces: positions by bronze_to_positions
-- uses: hourly_summary, land_snapshots
SELECT *, EXISTS (FROM land_snapshots l WHERE l.dt = s.dt AND l.hh = s.hh) AS refreshed
FROM hourly_summary s
