SELECT d.id AS order_detail_id, order_id, order_status, user_id, final_total_amount, original_total_amount,
       sku_id, sku_num, order_price AS sku_price
FROM order_detail d JOIN order_info o ON o.id = d.order_id
WHERE epoch_us(greatest(d.recv_time, o.recv_time))
    < floor(epoch_us(least(d.recv_time, o.recv_time)) / 5000000) * 5000000 + 15000000
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY greatest(d.recv_time, o.recv_time), d.seq, o.seq) = 1
