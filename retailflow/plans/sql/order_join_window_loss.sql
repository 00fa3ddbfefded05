WITH gaps AS (
    SELECT d.id, (epoch_us(d.recv_time) - epoch_us(o.recv_time)) / 1000000 AS gap
    FROM (SELECT * FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY recv_time, seq) = 1) d
    LEFT JOIN (SELECT id, min(recv_time) AS recv_time FROM order_info GROUP BY id) o ON o.id = d.order_id
)
SELECT bound_seconds, count(id) FILTER (abs(gap) <= bound_seconds) AS matched,
       count(id) FILTER (gap < -bound_seconds) AS too_early,
       count(id) FILTER (gap > bound_seconds) AS too_late, count(id) FILTER (gap IS NULL) AS no_order
FROM (VALUES (5), (10), (15), (60), (600), (86400)) AS bounds (bound_seconds) LEFT JOIN gaps ON true
GROUP BY bound_seconds
