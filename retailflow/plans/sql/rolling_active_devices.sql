SELECT *, dau / mau AS stickiness
FROM (
    SELECT d.day::VARCHAR AS dt, count(DISTINCT mid) FILTER (v.day = d.day) AS dau,
           count(DISTINCT mid) FILTER (v.day >= d.day - 6) AS wau, count(DISTINCT mid) AS mau
    FROM (SELECT DISTINCT day FROM device_days) d JOIN device_days v ON v.day BETWEEN d.day - 29 AND d.day
    GROUP BY d.day
)
