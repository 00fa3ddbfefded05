SELECT line_no, CASE WHEN f[10] = '' THEN '' ELSE f[10][1:3] || 'xxxx' || f[10][8:11] END AS phone,
       array_to_string(f[1:9] || [phone] || f[11:], chr(9)) AS line
FROM activity_lines
WHERE length(f[10]) NOT BETWEEN 1 AND 10
