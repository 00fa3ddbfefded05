SELECT watch_date, coalesce(region, 'unknown') AS region, count(DISTINCT uid) AS watchers
FROM watch_records LEFT JOIN address_regions ON ip = (doc ->> 'ip')
GROUP BY ALL
