WITH todays AS (SELECT day, hour(recv_time)::INTEGER AS recv_hour, mid FROM feed_activity WHERE day = recv_time::DATE)
SELECT h.day::VARCHAR AS dt, h.recv_hour, count(DISTINCT mid) AS uv
FROM (SELECT DISTINCT day, recv_hour FROM todays) h JOIN todays t ON t.day = h.day AND t.recv_hour <= h.recv_hour
GROUP BY ALL
