-- uses: bronze_to_positions
SELECT *, false AS is_new FROM positions
UNION ALL
SELECT *, true FROM bronze_to_positions
