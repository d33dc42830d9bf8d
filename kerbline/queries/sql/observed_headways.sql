-- uses: stop_visits
WITH headways AS (
    SELECT *, date_diff('second', lag(arrival_local) OVER stop, arrival_local) AS seconds
    FROM stop_visits
    WINDOW stop AS (PARTITION BY cod_linha, sentido, stop_id ORDER BY arrival_local)
)
SELECT
    cod_linha, sentido, stop_id,
    arrival_local::DATE AS local_date,
    count(*) AS n_headways,
    avg(seconds) AS mean_headway_s,
    max(seconds) AS max_headway_s,
    sum(seconds * seconds) / nullif(2 * sum(seconds), 0) AS mean_wait_s
FROM headways
WHERE seconds <= 7200
GROUP BY ALL
