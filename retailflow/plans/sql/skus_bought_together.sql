WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS orders FROM baskets)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.orders, b.orders
HAVING pair_orders >= 3
