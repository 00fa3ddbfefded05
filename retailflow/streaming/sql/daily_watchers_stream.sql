SELECT DISTINCT watch_date, uid FROM watch_records
