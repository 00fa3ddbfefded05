SELECT user_age_group, user_gender, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
       coalesce(sum(final_total_amount), 0) AS amount, avg(final_total_amount) AS average_amount
FROM order_facts
WHERE created IS NOT NULL
GROUP BY ALL
