SELECT d.seq, d.id, sku_id, s.seq AS sku_seq, price, spu_id, tm_id, category3_id
FROM order_detail d LEFT JOIN sku_info s ON s.id = d.sku_id AND s.recv_time <= d.recv_time
QUALIFY row_number() OVER (PARTITION BY d.seq ORDER BY s.seq DESC) = 1
