-- uses: timetable_calls, service_dates
SELECT service_date, route_id, direction_id, count(*) AS n_trips
FROM (SELECT DISTINCT trip_id, route_id, service_id, direction_id FROM timetable_calls)
JOIN service_dates USING (service_id)
GROUP BY ALL
