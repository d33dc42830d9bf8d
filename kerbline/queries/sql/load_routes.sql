SELECT
    nullif(route_id, '') AS route_id,
    nullif(agency_id, '') AS agency_id,
    nullif(route_short_name, '') AS route_short_name,
    nullif(route_long_name, '') AS route_long_name,
    nullif(route_desc, '') AS route_desc,
    route_type
FROM gtfs_routes
