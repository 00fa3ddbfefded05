SELECT id,
       CASE WHEN regexp_full_match(data ->> 'user_id', '-?[0-9]+')
           THEN TRY_CAST(data ->> 'user_id' AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(data ->> 'province_id', '-?[0-9]+')
            THEN TRY_CAST(data ->> 'province_id' AS BIGINT) END AS province_id,
       data ->> 'order_status' AS order_status,
       CASE WHEN regexp_full_match(data ->> 'final_total_amount', '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(data ->> 'final_total_amount' AS DOUBLE) END AS final_total_amount,
       data ->> 'create_time' AS create_time, data ->> 'operate_time' AS operate_time, ts AS changed_ts
FROM row_envelopes
WHERE source_database = 'outlet' AND source_table = 'order_info' AND ts IS NOT NULL AND id IS NOT NULL
  AND change_type IN ('insert', 'update', 'delete', 'bootstrap-insert')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1 AND change_type <> 'delete'
