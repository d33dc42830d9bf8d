SELECT DISTINCT
    poll_id, feed,
    strftime(started_at, '%Y-%m-%d') AS dt,
    strftime(started_at, '%H') AS hh,
    strftime(finished_at, '%Y%m%d_%H%M%S') AS stamp,
    payload
FROM feed_polls
WHERE http_status < 400 AND finished_at IS NOT NULL AND json_valid(payload)
