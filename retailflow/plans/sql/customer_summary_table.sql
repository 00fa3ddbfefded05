WITH
placed AS (SELECT * FROM dated_orders WHERE user_id IS NOT NULL AND dt <= '2023-02-28'),
spending AS (
    SELECT user_id, min(dt) AS first_order_date, max(dt) AS last_order_date, count(*) AS orders,
           fsum(final_total_amount) AS spent, count(*) FILTER (dt >= '2023-02-22') AS recent_orders,
           fsum(final_total_amount) FILTER (dt >= '2023-02-22') AS recently_spent
    FROM placed GROUP BY user_id
),
favourites AS (
    SELECT user_id, category3_id
    FROM placed o JOIN current_lines d ON d.order_id = o.id JOIN current_skus s ON s.id = d.sku_id
    WHERE category3_id IS NOT NULL
    GROUP BY user_id, category3_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category3_id) = 1
),
visits AS (
    SELECT DISTINCT TRY_CAST(doc ->> '$.common.uid' AS BIGINT) AS user_id, day
    FROM app_events
    WHERE regexp_full_match(doc ->> '$.common.uid', '-?[0-9]+') AND user_id IS NOT NULL AND day <= '2023-02-28'
),
streak_starts AS (SELECT * FROM visits EXCEPT SELECT user_id, day + 1 FROM visits),
activity AS (
    SELECT v.user_id, max(v.day) AS last_day, count(*) AS days, max(v.day - s.day + 1) AS streak
    FROM visits v ASOF JOIN streak_starts s ON s.user_id = v.user_id AND s.day <= v.day
    GROUP BY v.user_id
)
SELECT user_id, user_level, first_order_date, last_order_date, coalesce(orders, 0) AS order_count,
       coalesce(spent, 0) AS amount, coalesce(recent_orders, 0) AS order_count_7d,
       coalesce(recently_spent, 0) AS amount_7d, category3_id AS top_category3_id,
       last_day::VARCHAR AS last_active_date, coalesce(days, 0) AS active_days, coalesce(streak, 0) AS longest_streak
FROM (SELECT id AS user_id, user_level FROM current_users)
FULL JOIN spending USING (user_id) FULL JOIN favourites USING (user_id) FULL JOIN activity USING (user_id)
