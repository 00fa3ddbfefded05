SELECT d.seq, order_id::VARCHAR AS msg_key, d.id, order_id, sku_id, order_price, sku_num, d.sku_name, d.create_time,
       spu_id, tm_id, category3_id, spu_name, tm_name, category3_name
FROM order_detail d LEFT JOIN current_skus s ON s.id = d.sku_id
