WITH
line_totals AS (SELECT order_id AS id, count(*) AS n, sum(line_amount) AS line_total FROM current_lines GROUP BY ALL),
amounts AS (
    SELECT id, coalesce(final_total_amount::VARCHAR::DECIMAL(20, 2), 0) AS paid,
           coalesce(original_total_amount::VARCHAR::DECIMAL(20, 2), 0) AS list_total,
           coalesce(benefit_reduce_amount::VARCHAR::DECIMAL(20, 2), 0) AS discount,
           coalesce(feight_fee::VARCHAR::DECIMAL(20, 2), 0) AS freight
    FROM current_orders
)
SELECT id AS order_id, coalesce(n, 0) AS lines, (list_total - coalesce(line_total, 0))::DECIMAL(20, 2) AS lines_gap,
       (paid - list_total + discount - freight)::DECIMAL(20, 2) AS total_gap
FROM amounts LEFT JOIN line_totals USING (id)
WHERE lines = 0 OR lines_gap <> 0 OR total_gap <> 0
