SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY sum(line_amount) DESC, spu_id)::INTEGER AS rank, spu_id,
       spu_name,
       coalesce(sum(sku_num), 0)::BIGINT AS units, sum(line_amount)::DECIMAL(20, 2) AS amount
FROM current_lines d JOIN dated_orders o ON o.id = d.order_id JOIN current_skus s ON s.id = d.sku_id
WHERE spu_id IS NOT NULL
GROUP BY dt, spu_id, spu_name
QUALIFY rank <= 10
