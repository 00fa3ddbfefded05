WITH RECURSIVE
links AS (
    SELECT a.sku_id AS source, b.sku_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.sku_id) AS part
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY a.sku_id, b.sku_id
),
nodes AS (SELECT source AS sku_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY source),
scores(step, sku_id, n, score) AS (
    SELECT 0, sku_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15 / n + 0.85 * sum(score * part)
    FROM scores JOIN links ON source = sku_id
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT sku_id, neighbours, score FROM scores JOIN nodes USING (sku_id) WHERE step = 20
