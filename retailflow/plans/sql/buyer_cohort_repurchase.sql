WITH orders_by_week AS (
    SELECT *, date_trunc('week', created)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort
    FROM dated_orders
    WHERE user_id IS NOT NULL
)
SELECT cohort::VARCHAR AS cohort_week, ((week - cohort) // 7)::INTEGER AS week_offset,
       count(DISTINCT user_id) AS buyers, cohort_size,
       buyers / cohort_size AS share, coalesce(sum(final_total_amount), 0) AS amount
FROM orders_by_week JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM orders_by_week
    GROUP BY cohort) USING (cohort)
GROUP BY cohort, week, cohort_size
