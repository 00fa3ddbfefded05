SELECT lookup, count(found) AS checked_rows, count(found) FILTER (key IS NULL) AS null_rows,
       count(key) FILTER (NOT found) AS missed_rows, count(DISTINCT key) FILTER (NOT found) AS missed_keys
FROM (VALUES ('order_info.user_id'), ('order_info.province_id'), ('order_detail.order_id'), ('order_detail.sku_id'),
             ('sku_info.spu_id'), ('sku_info.tm_id'), ('sku_info.category3_id')) AS names (lookup)
LEFT JOIN (
    SELECT lookup, key, coalesce(found, false) AS found
    FROM (
        SELECT 'order_info.user_id' AS lookup, user_id AS key, user_id IN (SELECT id FROM user_info) AS found
        FROM current_orders
        UNION ALL SELECT 'order_info.province_id', province_id, province_id IN (SELECT id FROM provinces)
        FROM current_orders
        UNION ALL SELECT 'order_detail.order_id', order_id, order_id IN (SELECT id FROM order_info) FROM current_lines
        UNION ALL SELECT 'order_detail.sku_id', sku_id, sku_id IN (SELECT id FROM sku_info) FROM current_lines
        UNION ALL SELECT 'sku_info.spu_id', spu_id, spu_id IN (SELECT id FROM spu_info) FROM current_skus
        UNION ALL SELECT 'sku_info.tm_id', tm_id, tm_id IN (SELECT id FROM trademarks) FROM current_skus
        UNION ALL SELECT 'sku_info.category3_id', category3_id, category3_id IN (SELECT id FROM categories)
        FROM current_skus
    )
) USING (lookup)
GROUP BY lookup
