SELECT mid, day::VARCHAR AS dt, day::VARCHAR || '_' || mid AS doc_id, min(ts) * 1000 AS ts, count(*) AS events
FROM feed_activity
GROUP BY mid, day
