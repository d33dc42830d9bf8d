-- uses: land_snapshots
SELECT * FROM land_snapshots
