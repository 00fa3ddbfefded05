WITH
displays AS (
    SELECT ts, TRY_CAST(uid AS BIGINT) AS user_id, TRY_CAST(display ->> 'item' AS BIGINT) AS sku_id,
           display ->> 'display_type' AS display_type
    FROM (SELECT ts, doc ->> '$.common.uid' AS uid, unnest(doc -> '$.displays[*]') AS display FROM app_events)
    WHERE (display ->> 'item_type') = 'sku_id'
      AND regexp_full_match(uid, '-?[0-9]+') AND regexp_full_match(display ->> 'item', '-?[0-9]+')
),
credited AS (
    SELECT dt, s.ts IS NOT NULL AS attributed, display_type, sku_num, order_price
    FROM current_lines d
    JOIN dated_orders o ON o.id = d.order_id
    LEFT JOIN displays s
        ON s.user_id = o.user_id AND s.sku_id = d.sku_id AND epoch_ms(o.created) - s.ts BETWEEN 0 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY s.ts DESC, display_type DESC NULLS LAST) = 1
)
SELECT dt, attributed, display_type, count(*) AS lines, coalesce(sum(sku_num), 0)::BIGINT AS units,
       coalesce(sum(order_price * sku_num), 0) AS amount
FROM credited
GROUP BY ALL
