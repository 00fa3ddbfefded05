SELECT dt, province_id, name AS province_name, area_code AS province_area_code, count(*) AS order_count,
       count(DISTINCT user_id) AS buyers, coalesce(sum(final_total_amount), 0) AS amount
FROM dated_orders LEFT JOIN provinces p ON p.id = province_id
GROUP BY ALL
