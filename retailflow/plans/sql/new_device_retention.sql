SELECT day::VARCHAR AS dt, count(*) AS active_devices, count(*) FILTER (day = list_min(days)) AS new_devices,
       count(*) FILTER (day = list_min(days) AND list_contains(days, day + 1)) AS day1,
       count(*) FILTER (day = list_min(days) AND list_contains(days, day + 3)) AS day3,
       count(*) FILTER (day = list_min(days) AND list_contains(days, day + 7)) AS day7
FROM (SELECT day, list(day) OVER (PARTITION BY mid) AS days FROM device_days)
GROUP BY day
