WITH firsts AS (SELECT day, min(ts) // 3600000 % 24 AS first_hour FROM app_events GROUP BY day, mid)
SELECT h.day::VARCHAR AS dt, visit_hour,
       (SELECT count(*) FROM firsts f WHERE f.day = h.day AND first_hour = visit_hour) AS first_visits,
       (SELECT count(*) FROM firsts f WHERE f.day = h.day AND first_hour <= visit_hour) AS running_dau,
       (SELECT count(*) FROM firsts f WHERE f.day = h.day - 1 AND first_hour <= visit_hour) AS previous_running_dau
FROM (SELECT day, unnest(range(24))::INTEGER AS visit_hour FROM (SELECT DISTINCT day FROM firsts)) h
