-- uses: timetable_calls, service_dates
SELECT *, call_no < max(call_no) OVER (PARTITION BY trip_id) AS is_departure
FROM timetable_calls
WHERE service_id IN (SELECT service_id FROM service_dates WHERE service_date = DATE '2025-09-10')
QUALIFY departure_s IS NOT NULL
