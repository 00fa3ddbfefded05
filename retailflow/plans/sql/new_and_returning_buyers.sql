SELECT dt, count(*) FILTER (if_first_order = '1') AS new_buyers,
       count(DISTINCT user_id) - new_buyers AS returning_buyers,
       coalesce(sum(final_total_amount) FILTER (if_first_order = '1'), 0) AS first_order_amount,
       coalesce(sum(final_total_amount) FILTER (if_first_order = '0'), 0) AS repeat_amount
FROM order_facts
WHERE created IS NOT NULL AND user_id IS NOT NULL
GROUP BY dt
