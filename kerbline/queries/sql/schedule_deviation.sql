-- uses: stop_visits, line_calls, service_dates
WITH scheduled AS (
    SELECT cod_linha, sentido, stop_id, service_date + to_seconds(departure_s) AS due
    FROM line_calls JOIN service_dates USING (service_id)
    WHERE service_date IN (
        SELECT departure_local::DATE - unnest([-1, 0, 1, 2, 3, 4, 5]) FROM stop_visits
    )
), near AS (
    SELECT prefixo, departure_local, due, date_diff('second', due, departure_local) AS late_s
    FROM stop_visits JOIN scheduled USING (cod_linha, sentido, stop_id)
    WHERE abs(late_s) <= 1800
    QUALIFY row_number() OVER (PARTITION BY prefixo, departure_local ORDER BY abs(late_s), due) = 1
)
SELECT
    prefixo, departure_local, cod_linha, sentido, stop_id, due AS scheduled_local, late_s AS delay_s
FROM stop_visits LEFT JOIN near USING (prefixo, departure_local)
