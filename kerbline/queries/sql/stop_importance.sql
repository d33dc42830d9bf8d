-- uses: timetable_calls
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT a.stop_id, b.stop_id AS next_id, count(*) AS weight
    FROM timetable_calls a
    JOIN timetable_calls b ON a.trip_id = b.trip_id AND b.call_no = a.call_no + 1
    WHERE a.stop_id <> b.stop_id
    GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT stop_id, coalesce(sum(weight), 0)::BIGINT AS out_weight, count(*) OVER () AS n
    FROM (SELECT DISTINCT stop_id FROM timetable_calls) LEFT JOIN edges USING (stop_id)
    GROUP BY stop_id
), scores(step, stop_id, out_weight, n, score) AS (
    SELECT 0, stop_id, out_weight, n, 1 / n FROM nodes
    UNION ALL
    SELECT
        step + 1, stop_id, out_weight, n,
        0.15 / n + 0.85 * (
            coalesce(received, 0) + coalesce(sum(score) FILTER (out_weight = 0) OVER (), 0) / n
        )
    FROM scores
    LEFT JOIN (
        SELECT next_id, sum(score * weight / out_weight) AS received
        FROM scores JOIN edges USING (stop_id)
        GROUP BY next_id
    ) ON next_id = stop_id
    WHERE step < 20
)
SELECT stop_id, out_weight, score FROM scores WHERE step = 20
