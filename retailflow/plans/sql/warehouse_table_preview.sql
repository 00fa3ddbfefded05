SELECT line_id, form, strftime(recv_time, '%Y%m%d') AS dt FROM player_lines
WHERE form IS NOT NULL ORDER BY line_id LIMIT 10
