-- uses: parsed_files
WITH named AS (
    SELECT
        *,
        regexp_extract(
            file_path, '/posicao_(\d{8}_\d{6})(?:_([^/]+))?\.json$', ['stamp', 'feed']
        ) AS name,
        try_strptime(name['stamp'], '%Y%m%d_%H%M%S') AS collected_at
    FROM parsed_files
    WHERE regexp_full_match(file_path, 'dt=[^/]*/hh=[^/]*/posicao_[^/]*\.json')
)
SELECT
    file_path, dt, hh, modified_at,
    strlen(payload) AS size_bytes,
    CASE WHEN collected_at IS NOT NULL THEN nullif(name['feed'], '') END AS feed,
    collected_at,
    date_diff('second', collected_at, date_trunc('second', modified_at)) AS delay_s
FROM named
