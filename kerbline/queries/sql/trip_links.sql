-- uses: timetable_calls
SELECT DISTINCT x.stop_id AS a, y.stop_id AS b
FROM timetable_calls x JOIN timetable_calls y USING (trip_id)
