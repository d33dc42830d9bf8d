WITH polls AS (
    SELECT dt, cod_linha, hh, hr, list(DISTINCT prefixo) AS buses
    FROM positions
    WHERE cod_linha IS NOT NULL AND prefixo IS NOT NULL AND hr IS NOT NULL
    GROUP BY ALL
)
SELECT
    dt, cod_linha,
    count(*) AS n_polls,
    max(len(buses)) AS peak_vehicles,
    first(hr ORDER BY len(buses) DESC, hh, hr) AS peak_hr,
    avg(len(buses)) AS mean_vehicles,
    len(list_distinct(flatten(list(buses)))) AS day_vehicles
FROM polls
GROUP BY ALL
