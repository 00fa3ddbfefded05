WITH changes AS (
    SELECT * FROM order_info
    WHERE strftime(TRY_CAST(operate_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = operate_time
      AND operate_time >= '1970' AND operate_time < '2100'
)
SELECT id, user_id, expire_time,
       (SELECT min(c.operate_time) FROM changes c WHERE c.id = o.id AND c.order_status = 'PAID') AS late_paid_time
FROM current_orders o
WHERE strftime(TRY_CAST(expire_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = expire_time
  AND expire_time >= '1970' AND expire_time < '2100'
  AND TRY_CAST(expire_time AS TIMESTAMP) <= (SELECT max(recv_time) FROM order_info)
  AND NOT EXISTS (
      SELECT 1 FROM changes c
      WHERE c.id = o.id AND c.order_status IN ('PAID', 'CANCELLED') AND c.operate_time <= o.expire_time
  )
