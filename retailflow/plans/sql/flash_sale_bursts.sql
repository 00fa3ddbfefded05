WITH
minutes AS (
    SELECT dt, date_trunc('minute', created) AS minute, count(*) AS orders,
           coalesce(sum(final_total_amount), 0) AS amount
    FROM dated_orders
    GROUP BY ALL
),
busy AS (SELECT * FROM minutes QUALIFY orders >= 5 AND orders * 1440 >= 10 * sum(orders) OVER (PARTITION BY dt)),
openings AS (
    SELECT dt, minute FROM busy b
    WHERE NOT EXISTS (SELECT 1 FROM busy p WHERE p.dt = b.dt AND p.minute = b.minute - INTERVAL 1 MINUTE)
)
SELECT o.minute::VARCHAR AS start_time, count(*) AS minutes, sum(orders)::BIGINT AS order_count,
       max(orders) AS peak_orders, sum(amount) AS amount
FROM busy b ASOF JOIN openings o ON b.minute >= o.minute
GROUP BY o.minute
