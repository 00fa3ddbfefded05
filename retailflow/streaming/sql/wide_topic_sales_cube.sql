SELECT grouping(dt, province_name, category3_id, if_first_order)::INTEGER AS rolled_up,
       dt, province_name, category3_id, if_first_order,
       count(*) AS lines, count(DISTINCT order_id) AS order_count, fsum(final_detail_amount) AS amount
FROM wide_rows
GROUP BY CUBE (dt, province_name, category3_id, if_first_order)
HAVING count(*) > 0
