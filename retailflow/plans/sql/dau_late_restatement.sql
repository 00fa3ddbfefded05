SELECT day::VARCHAR AS dt, count(DISTINCT mid) FILTER (recv_time::DATE <= day) AS published,
       count(DISTINCT mid) FILTER (recv_time::DATE <= day + 3) AS within_three_days, count(DISTINCT mid) AS restated
FROM app_events
GROUP BY day
