WITH
cents AS (
    SELECT d.id, order_id, line_amount, (line_amount * 100)::HUGEINT AS part,
           (final_total_amount::VARCHAR::DECIMAL(18, 2) * 100)::HUGEINT AS paid,
           nullif((original_total_amount::VARCHAR::DECIMAL(18, 2) * 100)::HUGEINT, 0) AS whole
    FROM current_lines d JOIN current_orders o ON o.id = d.order_id
),
shares AS (
    SELECT *, coalesce(sign(paid * part) * sign(whole) * ((2 * abs(paid * part) + abs(whole)) // (2 * abs(whole))),
               0) AS share
    FROM cents
)
SELECT id AS order_detail_id, order_id, line_amount,
       (CASE WHEN paid IS NULL THEN NULL
             WHEN id = max(id) OVER (PARTITION BY order_id) THEN paid - sum(share) OVER (PARTITION BY order_id) + share
             ELSE share END::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS final_detail_amount
FROM shares
