SELECT mid, count(*) AS events, (SELECT count(*) FROM app_events) AS total_events
FROM app_events
GROUP BY mid
HAVING count(*) * 1000 > (SELECT count(*) FROM app_events)
