SELECT * FROM gtfs_calendar WHERE false
