WITH RECURSIVE
views AS (
    SELECT DISTINCT day, mid, ts, page_id, list_position(['product', 'cart', 'checkout', 'payment'], page_id) AS step
    FROM distinct_app_events
),
reached AS (
    SELECT * FROM views WHERE step = 1
    UNION
    SELECT v.* FROM reached r JOIN views v ON v.day = r.day AND v.mid = r.mid AND v.step = r.step + 1 AND v.ts >= r.ts
),
steps AS (
    SELECT DISTINCT day, unnest([1, 2, 3, 4]) AS step, unnest(['product', 'cart', 'checkout', 'payment']) AS page
    FROM views WHERE views.step IS NOT NULL
)
SELECT *, devices / nullif(coalesce(lag(devices) OVER (PARTITION BY dt ORDER BY step), devices), 0) AS share
FROM (
    SELECT day::VARCHAR AS dt, step, page, count(DISTINCT mid) AS devices
    FROM steps LEFT JOIN reached USING (day, step) GROUP BY ALL
)
