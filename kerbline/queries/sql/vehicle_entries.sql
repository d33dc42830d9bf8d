-- uses: parsed_files
WITH lines AS (
    SELECT file_path, unnest(json_extract(document, '$.l[*]')) AS line FROM parsed_files
)
SELECT file_path, line, unnest(list_append(json_extract(line, '$.vs[*]'), NULL)) AS vehicle
FROM lines
