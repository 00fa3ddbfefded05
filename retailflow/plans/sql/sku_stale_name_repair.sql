WITH names AS (
    SELECT 'spu_name' AS attribute, id, seq, recv_time, spu_name AS name FROM spu_info
    UNION ALL SELECT 'tm_name', id, seq, recv_time, name FROM base_info WHERE source_table = 'base_trademark'
    UNION ALL SELECT 'category3_name', id, seq, recv_time, name FROM base_info WHERE source_table = 'base_category3'
)
SELECT s.id AS sku_id, s.attribute, first(name ORDER BY n.seq DESC) FILTER (n.recv_time <= s.recv_time) AS stored_name,
       first(name ORDER BY n.seq DESC) AS current_name
FROM (
    SELECT id, recv_time, unnest(['spu_name', 'tm_name', 'category3_name']) AS attribute,
           unnest([spu_id, tm_id, category3_id]) AS key
    FROM current_skus
) s
JOIN names n ON n.attribute = s.attribute AND n.id = s.key
GROUP BY s.id, s.attribute
HAVING stored_name IS DISTINCT FROM current_name
