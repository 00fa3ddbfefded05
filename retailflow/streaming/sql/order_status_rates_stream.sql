SELECT date_trunc('minute', recv_time)::VARCHAR AS minute_start, coalesce(order_status, 'unknown') AS order_status,
       count(*) AS messages, coalesce(sum(final_total_amount), 0) AS amount
FROM order_info
GROUP BY ALL
