SELECT 'detail' AS side, d.id, d.order_id,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN d.created IS NULL OR o.created IS NULL THEN 'bad_time'
            ELSE 'outside_bound' END AS reason,
       (epoch(d.created) - epoch(o.created))::BIGINT AS gap_seconds
FROM current_lines d LEFT JOIN current_orders o ON o.id = d.order_id
WHERE d.id NOT IN (SELECT order_detail_id FROM wide_rows)
UNION ALL
SELECT 'order', id, id, 'no_detail', NULL FROM current_orders WHERE id NOT IN (SELECT order_id FROM wide_rows)
