WITH
active AS (
    SELECT DISTINCT day::VARCHAR AS dt, TRY_CAST(doc ->> '$.common.uid' AS BIGINT) AS user_id
    FROM app_events
    WHERE regexp_full_match(doc ->> '$.common.uid', '-?[0-9]+') AND user_id IS NOT NULL
),
buying AS (SELECT DISTINCT dt, user_id FROM dated_orders WHERE user_id IS NOT NULL)
SELECT dt, count(a.user_id) AS active_users, count(a.user_id) FILTER (b.user_id IS NOT NULL) AS active_buyers,
       count(*) FILTER (a.user_id IS NULL) AS other_buyers, active_buyers / active_users AS conversion
FROM active a FULL JOIN buying b USING (dt, user_id)
GROUP BY dt
HAVING active_users > 0
