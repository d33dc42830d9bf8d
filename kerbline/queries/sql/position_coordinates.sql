SELECT DISTINCT lat, lon FROM positions
