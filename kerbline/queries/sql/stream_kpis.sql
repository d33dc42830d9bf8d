-- uses: refresh_lake
SELECT * FROM refresh_lake
