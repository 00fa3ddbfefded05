SELECT strftime(recv_time, '%Y-%m-%d') AS dt,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN source_table IS NULL OR source_table NOT IN ('order_info', 'order_detail') THEN 'other_table'
            WHEN is_marker THEN 'marker' WHEN len(json_keys(data)) > 0 THEN 'forwarded' ELSE 'no_data' END AS outcome,
       count(*) AS messages, count(*) FILTER (message IS NOT NULL AND copy > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY message ORDER BY seq) AS copy FROM row_envelopes)
GROUP BY ALL
