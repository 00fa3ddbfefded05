SELECT (DATE '1970-01-01' + (start_ts // 86400000)::INTEGER)::VARCHAR AS dt, count(*) AS visits,
       count(DISTINCT mid) AS devices, avg((page_views <= 1)::INTEGER) AS bounce_share,
       avg(page_views) AS average_page_views, avg(end_ts - start_ts) / 1000 AS average_seconds
FROM app_sessions
GROUP BY ALL
