-- uses: bronze_to_positions
SELECT * FROM bronze_to_positions
