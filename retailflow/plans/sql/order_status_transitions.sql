SELECT from_status, to_status, count(*) AS moves, avg(seconds) AS average_seconds, max(seconds) AS max_seconds
FROM (
    SELECT order_status AS from_status, lead(order_status) OVER history AS to_status,
           lead(second) OVER history - second AS seconds
    FROM status_entries
    WINDOW history AS (PARTITION BY id ORDER BY second, seq)
)
WHERE to_status IS NOT NULL
GROUP BY ALL
