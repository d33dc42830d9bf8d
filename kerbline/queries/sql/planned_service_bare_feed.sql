-- replaces: gtfs_routes by no_routes
-- replaces: gtfs_calendar by no_calendar
-- uses: planned_service
SELECT * REPLACE ('Outro' AS tipo_dia) FROM planned_service
