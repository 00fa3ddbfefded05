SELECT (3 - grouping(category2_id) - grouping(category3_id) - grouping(tm_id))::INTEGER AS level, category2_id,
       category3_id, tm_id,
       count(DISTINCT o.id) AS order_count, coalesce(sum(sku_num), 0)::BIGINT AS units,
       coalesce(sum(order_price * sku_num), 0) AS amount
FROM current_lines d JOIN dated_orders o ON o.id = d.order_id LEFT JOIN current_skus s ON s.id = d.sku_id
GROUP BY ROLLUP (category2_id, category3_id, tm_id)
HAVING count(*) > 0
