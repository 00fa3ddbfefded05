WITH early AS (SELECT * FROM order_info WHERE recv_time < TIMESTAMP '2023-02-15')
SELECT id, user_id, create_time,
       CASE WHEN user_id IS NOT NULL AND created IS NOT NULL
             AND user_id NOT IN (SELECT user_id FROM early WHERE user_id IS NOT NULL)
             AND row_number() OVER (PARTITION BY user_id ORDER BY created NULLS LAST, id) = 1
            THEN '1' ELSE '0' END AS if_first_order
FROM current_orders
WHERE id NOT IN (SELECT id FROM early)
