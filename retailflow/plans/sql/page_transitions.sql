SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(during_time) AS average_during_time
FROM (
    SELECT page_id AS from_page, during_time,
           CASE WHEN lead(ts) OVER views - ts <= 1800000 THEN lead(page_id) OVER views END AS to_page
    FROM distinct_app_events
    WHERE page_id IS NOT NULL
    WINDOW views AS (PARTITION BY mid ORDER BY ts, seq)
)
GROUP BY from_page, to_page
