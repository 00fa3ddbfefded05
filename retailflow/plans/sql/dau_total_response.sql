SELECT day::VARCHAR AS dt, count(mid) AS total, '[{"id":"dau","name":"add","value":"' || count(mid) || '"}]' AS response
FROM (SELECT mid, day FROM device_days UNION ALL SELECT NULL, DATE '2023-03-01')
GROUP BY day
