WITH seen AS (
    SELECT
        cod_linha,
        count(DISTINCT prefixo) AS n_vehicles, count(*) AS n_records, count(DISTINCT dt) AS n_days
    FROM positions
    GROUP BY ALL
), listed AS (
    SELECT
        route_short_name AS cod_linha,
        count(DISTINCT route_id) AS n_routes, count(DISTINCT trip_id) AS n_trips
    FROM gtfs_routes LEFT JOIN gtfs_trips USING (route_id)
    GROUP BY ALL
)
SELECT
    cod_linha,
    CASE
        WHEN listed.n_routes IS NULL THEN 'telemetry_only'
        WHEN seen.n_records IS NULL THEN 'timetable_only'
        ELSE 'both'
    END AS status,
    coalesce(COLUMNS('^n_'), 0)
FROM listed FULL JOIN seen USING (cod_linha)
WHERE cod_linha IS NOT NULL
