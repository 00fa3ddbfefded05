SELECT seq, id, user_id,
       CASE WHEN user_id IS NOT NULL AND row_number() OVER (
                PARTITION BY user_id ORDER BY floor(epoch_us(recv_time) / 5000000), create_time NULLS LAST, seq) = 1
            THEN '1' ELSE '0' END AS if_first_order
FROM order_info
