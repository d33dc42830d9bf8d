-- uses: parsed_files, vehicle_entries, snapshot_triage
WITH usable AS (
    SELECT file_path, dt, hh, document ->> 'hr' AS hr
    FROM parsed_files
    WHERE file_path IN (SELECT file_path FROM snapshot_triage WHERE status = 'ok')
)
SELECT
    file_path, dt, hh, hr,
    line ->> 'c' AS cod_linha,
    line ->> 'lt0' AS letreiro_origem,
    line ->> 'lt1' AS letreiro_destino,
    try_cast(line ->> 'sl' AS BIGINT) AS sentido,
    vehicle ->> 'p' AS prefixo,
    try_cast(vehicle ->> 'a' AS BOOLEAN) AS acessivel,
    vehicle ->> 'ta' AS ts_posicao,
    try_cast(vehicle ->> 'py' AS DOUBLE) AS lat,
    try_cast(vehicle ->> 'px' AS DOUBLE) AS lon
FROM usable JOIN vehicle_entries USING (file_path)
WHERE json_type(vehicle) = 'OBJECT'
