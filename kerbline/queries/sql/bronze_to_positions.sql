-- uses: file_positions
SELECT * EXCLUDE (file_path) FROM file_positions
