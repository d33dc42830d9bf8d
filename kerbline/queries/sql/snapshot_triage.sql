-- uses: parsed_files, vehicle_entries
WITH contents AS (
    SELECT
        file_path,
        count(*) FILTER (json_type(vehicle) = 'OBJECT') AS n_vehicles,
        bool_or(
            json_type(line) NOT IN ('NULL', 'OBJECT')
            OR json_type(line, '$.c') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            OR json_type(line, '$.lt0') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            OR json_type(line, '$.lt1') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            OR json_type(line, '$.sl') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR json_type(line, '$.vs') NOT IN ('NULL', 'ARRAY')
            OR json_type(vehicle) NOT IN ('NULL', 'OBJECT')
            OR json_type(vehicle, '$.p') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            OR json_type(vehicle, '$.ta') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            OR json_type(vehicle, '$.a') NOT IN ('NULL', 'BOOLEAN')
            OR json_type(vehicle, '$.py') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            OR json_type(vehicle, '$.px') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        ) AS mistyped
    FROM vehicle_entries
    GROUP BY file_path
)
SELECT
    file_path, dt, hh,
    CASE
        WHEN NOT ends_with(file_path, '.json') THEN 'not_json'
        WHEN lower(trim(payload, ' ' || chr(9) || chr(10) || chr(13))) IN ('', 'null') THEN 'blank'
        WHEN document IS NULL THEN 'invalid'
        WHEN json_type(document) <> 'OBJECT' OR mistyped
            OR json_type(document, '$.hr') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            OR json_type(document, '$.l') NOT IN ('NULL', 'ARRAY') THEN 'wrong_type'
        WHEN dt IS NULL OR hh IS NULL THEN 'misplaced'
        WHEN n_vehicles > 0 THEN 'ok'
        ELSE 'no_vehicles'
    END AS status,
    CASE WHEN status = 'ok' THEN n_vehicles ELSE 0 END AS n_positions
FROM parsed_files LEFT JOIN contents USING (file_path)
