SELECT strftime(recv_time, '%Y%m%d') AS dt,
       CASE WHEN form IS NULL THEN 'field_count' WHEN NOT decodes THEN 'bad_escape' WHEN doc IS NULL THEN 'bad_json'
            WHEN uid IS NULL THEN 'no_uid' WHEN ts BETWEEN 0 AND 4102444799 THEN 'ok' ELSE 'bad_ts' END AS outcome,
       count(*) AS lines, count(DISTINCT line_id) AS distinct_lines, min(line_id) AS first_line_id
FROM player_payloads
GROUP BY ALL
