WITH outlet_rows AS (
    SELECT source_table, id, data ->> 'create_time' AS create_time,
           CASE WHEN strftime(TRY_CAST(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
                 AND create_time >= '1970' AND create_time < '2100'
                     THEN epoch(TRY_CAST(create_time AS TIMESTAMP)) END AS created,
           CASE WHEN regexp_full_match(data ->> 'order_id', '-?[0-9]+')
               THEN TRY_CAST(data ->> 'order_id' AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(data ->> 'sku_id', '-?[0-9]+')
               THEN TRY_CAST(data ->> 'sku_id' AS BIGINT) END AS sku_id,
           CASE WHEN regexp_full_match(data ->> 'order_price', '-?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(data ->> 'sku_num', '-?[0-9]+')
                THEN TRY_CAST(data ->> 'order_price' AS DOUBLE) * TRY_CAST(data ->> 'sku_num' AS BIGINT) END AS amount
    FROM statement_rows
    WHERE source_database = 'outlet' AND change_type IN ('INSERT', 'UPDATE', 'DELETE') AND es IS NOT NULL
        AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY es DESC, seq DESC, pos DESC) = 1
        AND change_type <> 'DELETE'
)
SELECT o.create_time[1:10] AS dt, spu_id, spu_name, count(*) AS lines, coalesce(sum(d.amount), 0) AS amount
FROM outlet_rows d
JOIN outlet_rows o ON o.id = d.order_id AND abs(d.created - o.created) <= 10
LEFT JOIN current_skus s ON s.id = d.sku_id
WHERE d.source_table = 'order_detail' AND o.source_table = 'order_info'
GROUP BY ALL
