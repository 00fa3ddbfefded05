SELECT *, sum(amount) OVER (PARTITION BY create_date ORDER BY create_hour) AS day_amount
FROM (
    SELECT dt AS create_date, strftime(created, '%H') AS create_hour, count(*) AS order_count,
           count(*) FILTER (order_status = 'CANCELLED') AS cancelled_count,
           coalesce(sum(final_total_amount), 0) AS amount
    FROM dated_orders
    GROUP BY ALL
)
