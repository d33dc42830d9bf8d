-- uses: snapshot_triage, hourly_summary, load_stops, stop_coordinates, trips_with_day_type
WITH stages(stage, rows_read, rows_kept) AS (
    SELECT 'snapshots', count(*), count(*) FILTER (n_positions > 0) FROM snapshot_triage
    UNION ALL
    SELECT 'positions', (SELECT count(*) FROM positions), coalesce(sum(qtd_registros), 0)::BIGINT
    FROM hourly_summary
    UNION ALL
    SELECT 'stops', (SELECT count(*) FROM gtfs_stops), count(*) FROM load_stops
    UNION ALL
    SELECT 'coordinates', (SELECT count(*) FROM load_stops), count(*) FROM stop_coordinates
    UNION ALL
    SELECT 'trips', count(*), count(hh) FROM trips_with_day_type
)
SELECT *, rows_read - rows_kept AS rows_dropped FROM stages
