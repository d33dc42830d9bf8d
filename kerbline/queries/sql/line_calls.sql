-- uses: timetable_calls
SELECT DISTINCT c.*, route_short_name AS cod_linha, direction_id + 1 AS sentido
FROM timetable_calls c JOIN gtfs_routes USING (route_id)
