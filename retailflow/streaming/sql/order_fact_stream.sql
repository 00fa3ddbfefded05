SELECT id, province_id, order_status, user_id, final_total_amount, benefit_reduce_amount, original_total_amount,
       feight_fee, expire_time, create_time, operate_time, dt AS create_date, strftime(created, '%H') AS create_hour,
       if_first_order, province_name, province_area_code, user_age_group, user_gender
FROM order_facts
