SELECT
    *,
    list_filter(string_split(file_path, '/')[:-2], lambda f: starts_with(f, 'dt='))[-1][4:] AS dt,
    list_filter(string_split(file_path, '/')[:-2], lambda f: starts_with(f, 'hh='))[-1][4:] AS hh,
    CASE WHEN json_valid(payload) THEN payload::JSON END AS document
FROM snapshot_files
