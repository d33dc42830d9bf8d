WITH ids(source_table, record_id) AS (
    SELECT 'gtfs_routes', route_id FROM gtfs_routes
    UNION ALL SELECT 'gtfs_stops', stop_id FROM gtfs_stops
    UNION ALL SELECT 'gtfs_trips', trip_id FROM gtfs_trips
    UNION ALL SELECT 'gtfs_stop_times', trip_id FROM gtfs_stop_times
    UNION ALL SELECT 'gtfs_calendar', service_id FROM gtfs_calendar
), offences(source_table, rule, record_id) AS (
    SELECT source_table, 'null_id', record_id FROM ids WHERE record_id IS NULL
    UNION ALL
    SELECT source_table, 'repeated_id', record_id FROM ids
    WHERE record_id IS NOT NULL AND source_table <> 'gtfs_stop_times'
    QUALIFY count(*) OVER (PARTITION BY source_table, record_id) > 1
    UNION ALL
    SELECT 'gtfs_trips', 'unknown_route', trip_id
    FROM gtfs_trips ANTI JOIN gtfs_routes USING (route_id)
    UNION ALL
    SELECT 'gtfs_trips', 'unknown_service', trip_id
    FROM gtfs_trips ANTI JOIN gtfs_calendar USING (service_id)
    UNION ALL
    SELECT 'gtfs_trips', 'no_stop_times', trip_id
    FROM gtfs_trips ANTI JOIN gtfs_stop_times USING (trip_id)
    UNION ALL
    SELECT 'gtfs_stop_times', 'unknown_trip', trip_id
    FROM gtfs_stop_times ANTI JOIN gtfs_trips USING (trip_id)
    UNION ALL
    SELECT 'gtfs_stop_times', 'unknown_stop', trip_id
    FROM gtfs_stop_times ANTI JOIN gtfs_stops USING (stop_id)
    UNION ALL
    SELECT 'gtfs_stop_times', 'repeated_sequence', trip_id FROM gtfs_stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY trip_id, stop_sequence) > 1
    UNION ALL
    SELECT 'gtfs_stop_times', 'bad_time', trip_id FROM gtfs_stop_times
    WHERE NOT regexp_full_match(departure_time, ' *\d\d?:[0-5]\d:[0-5]\d *')
    UNION ALL
    SELECT 'gtfs_stops', 'no_location', stop_id FROM gtfs_stops
    WHERE (
        regexp_full_match(stop_lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND regexp_full_match(stop_lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(stop_lat AS DOUBLE)) AND isfinite(try_cast(stop_lon AS DOUBLE))
    ) IS NOT TRUE
)
SELECT *, count(*) AS n_rows FROM offences GROUP BY ALL
