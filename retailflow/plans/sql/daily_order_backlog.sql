WITH
stays AS (
    SELECT order_status, DATE '1970-01-01' + (second // 86400)::INTEGER AS since,
           lead(since) OVER (PARTITION BY id ORDER BY second, seq) AS until
    FROM status_entries
),
days AS (
    SELECT order_status, unnest(generate_series(min(since), (SELECT max(since) FROM stays), INTERVAL 1 DAY))::DATE AS day
    FROM stays GROUP BY order_status
)
SELECT day::VARCHAR AS dt, order_status, count(*) FILTER (since = day) AS entered,
       count(*) FILTER (until = day) AS exited,
       count(*) FILTER (since <= day AND (until IS NULL OR until > day)) AS orders
FROM days JOIN stays USING (order_status)
GROUP BY ALL
