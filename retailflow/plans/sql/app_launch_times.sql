SELECT version, count(*) AS launches, list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS median_ms,
       list(ms ORDER BY ms)[(count(*) * 95 + 99) // 100] AS p95_ms, max(ms) AS slowest_ms
FROM (
    SELECT doc ->> '$.common.vc' AS version, TRY_CAST(doc ->> '$.start.loading_time' AS BIGINT) AS ms
    FROM distinct_app_events
    WHERE regexp_full_match(doc ->> '$.start.loading_time', '-?[0-9]+')
)
WHERE ms >= 0
GROUP BY version
