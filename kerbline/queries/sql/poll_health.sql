-- uses: land_snapshots
WITH attempts AS (
    SELECT DISTINCT
        poll_id, feed, started_at,
        (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
        poll_id IN (SELECT poll_id FROM land_snapshots) AS landed
    FROM feed_polls
)
SELECT
    feed,
    strftime(started_at, '%Y-%m-%d') AS dt,
    strftime(started_at, '%H') AS hh,
    count(*) AS n_attempts,
    count(*) FILTER (landed) AS n_landed,
    count(*) FILTER (NOT landed) AS n_failed,
    count(*) FILTER (seconds IS NULL) AS n_unanswered,
    count(*) FILTER (seconds > 60) AS n_slow,
    avg(seconds) AS mean_duration_s,
    max(seconds) AS max_duration_s
FROM attempts
GROUP BY ALL
