SELECT category3_id, category3_name, count(*) AS lines, sum(line_amount)::DECIMAL(20, 2) AS amount,
       coalesce(sum(line_amount) FILTER (order_status = 'CANCELLED'), 0)::DECIMAL(20, 2) AS cancelled_amount,
       coalesce(sum(line_amount) FILTER (order_status = 'REFUNDED'), 0)::DECIMAL(20, 2) AS refunded_amount,
       (cancelled_amount + refunded_amount)::DOUBLE / nullif(amount, 0) AS lost_share
FROM current_lines d JOIN dated_orders o ON o.id = d.order_id LEFT JOIN current_skus s ON s.id = d.sku_id
GROUP BY category3_id, category3_name
