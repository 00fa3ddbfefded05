SELECT strftime(time_bucket(INTERVAL 10 SECOND, recv_time) - to_seconds(back), '%Y-%m-%d %H:%M:%S') AS window_start,
       sku_id,
       count(*) AS messages, coalesce(sum(sku_num), 0)::BIGINT AS units,
       coalesce(sum(order_price * sku_num), 0) AS amount
FROM (SELECT *, unnest([0, 10]) AS back FROM order_detail WHERE sku_id IS NOT NULL)
GROUP BY ALL
