SELECT
    nullif(stop_id, '') AS stop_id,
    nullif(stop_code, '') AS stop_code,
    nullif(stop_name, '') AS stop_name,
    nullif(stop_desc, '') AS stop_desc,
    try_cast(stop_lat AS DOUBLE) AS stop_lat,
    try_cast(stop_lon AS DOUBLE) AS stop_lon,
    nullif(zone_id, '') AS zone_id,
    location_type,
    nullif(parent_station, '') AS parent_station
FROM gtfs_stops s
WHERE regexp_full_match(s.stop_lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND regexp_full_match(s.stop_lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(s.stop_lat AS DOUBLE)) AND isfinite(try_cast(s.stop_lon AS DOUBLE))
