SELECT * FROM gtfs_routes WHERE false
