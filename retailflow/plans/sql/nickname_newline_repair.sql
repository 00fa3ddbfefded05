SELECT line_id, replace(fields[2], chr(10), '') AS nickname,
       array_to_string([fields[1], replace(fields[2], chr(10), '')] || fields[3:], chr(9)) AS line
FROM player_lines
WHERE form IS NOT NULL
