-- uses: timetable_calls
SELECT DISTINCT stop_id
FROM timetable_calls
WHERE stop_id IN (SELECT stop_id FROM gtfs_stops WHERE parent_station IS NOT NULL)
