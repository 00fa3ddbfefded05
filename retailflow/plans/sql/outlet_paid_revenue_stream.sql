WITH outlet_rows AS (
    SELECT source_table, id, data ->> 'spu_name' AS spu_name, data ->> 'create_time' AS create_time,
           data ->> 'order_status' AS status,
           count(*) FILTER (change_type = 'delete') OVER (PARTITION BY source_table, id) > 0 AS deleted,
           CASE WHEN strftime(TRY_CAST(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
                 AND create_time >= '1970' AND create_time < '2100'
                THEN epoch(TRY_CAST(create_time AS TIMESTAMP)) END AS created,
           list_transform(data ->> ['$.order_id', '$.sku_id', '$.spu_id', '$.sku_num'],
               lambda text: CASE WHEN regexp_full_match(text, '-?[0-9]+')
                   THEN TRY_CAST(text AS BIGINT) END) AS integers,
           integers[1] AS order_id, integers[2] AS sku_id, integers[3] AS spu_id, integers[4] AS sku_num,
           list_transform(data ->> ['$.order_price', '$.final_total_amount', '$.original_total_amount'],
               lambda text: CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN text::DOUBLE END) AS numbers,
           numbers[1] AS price, numbers[2] AS paid, numbers[3] AS list_total
    FROM row_envelopes
    WHERE source_database = 'outlet' AND NOT is_marker AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_table, id
        ORDER BY CASE WHEN source_table = 'order_info' THEN data ->> 'operate_time' END DESC NULLS LAST, seq DESC) = 1
)
SELECT s.spu_id, p.spu_name, coalesce(sum(o.paid * d.price * d.sku_num / nullif(o.list_total, 0)), 0) AS amount
FROM outlet_rows d
JOIN outlet_rows o ON o.source_table = 'order_info' AND o.id = d.order_id AND abs(d.created - o.created) <= 10
LEFT JOIN outlet_rows s ON s.source_table = 'sku_info' AND s.id = d.sku_id
LEFT JOIN outlet_rows p ON p.source_table = 'spu_info' AND p.id = s.spu_id
WHERE d.source_table = 'order_detail' AND NOT d.deleted AND NOT o.deleted AND o.status IN ('PAID', 'SHIPPED')
GROUP BY ALL
