-- uses: trips_with_day_type, load_routes
SELECT t.*, route_short_name, route_long_name, route_type
FROM trips_with_day_type t LEFT JOIN load_routes r ON t.route_id IS NOT DISTINCT FROM r.route_id
