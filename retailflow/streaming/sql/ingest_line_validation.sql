SELECT line_id, line FROM player_lines WHERE form IS NOT NULL
