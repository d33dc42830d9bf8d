-- uses: stop_visits, line_calls, service_dates
WITH scheduled AS (
    SELECT DISTINCT cod_linha, sentido, stop_id, service_date + to_seconds(departure_s) AS due
    FROM line_calls JOIN service_dates USING (service_id)
    WHERE departure_s IS NOT NULL AND service_date IN (
        SELECT departure_local::DATE - unnest([-1, 0, 1, 2, 3, 4, 5]) FROM stop_visits
    )
), spaced AS (
    SELECT *, count(*) OVER (
        PARTITION BY cod_linha, sentido, stop_id ORDER BY due
        RANGE BETWEEN INTERVAL 899 SECONDS PRECEDING AND INTERVAL 899 SECONDS FOLLOWING
    ) > 1 AS frequent
    FROM scheduled
), judged AS (
    SELECT prefixo, departure_local, frequent, date_diff('second', due, departure_local) AS delay_s
    FROM stop_visits JOIN spaced USING (cod_linha, sentido, stop_id)
    WHERE delay_s BETWEEN -300 AND 1800
    QUALIFY row_number() OVER (PARTITION BY prefixo, departure_local ORDER BY due DESC) = 1
)
SELECT
    cod_linha, sentido,
    departure_local::DATE AS local_date,
    count(*) FILTER (NOT frequent AND delay_s < -60) AS n_early,
    count(*) FILTER (NOT frequent AND delay_s BETWEEN -60 AND 300) AS n_punctual,
    count(*) FILTER (NOT frequent AND delay_s > 300) AS n_late,
    count(*) FILTER (frequent) AS n_frequent,
    count(*) FILTER (delay_s IS NULL) AS n_unscheduled,
    avg((delay_s BETWEEN -60 AND 300)::INTEGER) FILTER (NOT frequent) AS punctual_share,
    avg(delay_s) FILTER (NOT frequent) AS mean_delay_s
FROM stop_visits LEFT JOIN judged USING (prefixo, departure_local)
GROUP BY ALL
