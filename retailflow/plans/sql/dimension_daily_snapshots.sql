WITH
messages AS (
    SELECT 'user_info' AS dim_table, id, seq, recv_time, user_level AS label FROM user_info
    UNION ALL BY NAME SELECT 'spu_info' AS dim_table, id, seq, recv_time, spu_name AS label FROM spu_info
    UNION ALL BY NAME SELECT 'sku_info' AS dim_table, id, seq, recv_time, sku_name AS label, spu_id, tm_id, category3_id
    FROM sku_info
    UNION ALL BY NAME SELECT id, seq, recv_time, name AS label,
        CASE WHEN source_table IN ('base_province', 'base_category3', 'base_trademark') THEN source_table END AS dim_table
    FROM base_info
),
versions AS (
    SELECT * FROM (SELECT DISTINCT recv_time::DATE AS day FROM messages) JOIN messages ON recv_time::DATE <= day
    WHERE dim_table IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, dim_table, id ORDER BY seq DESC) = 1
)
SELECT v.day::VARCHAR AS dt, v.dim_table, v.id, v.seq, v.label,
       p.label AS spu_name, t.label AS tm_name, c.label AS category3_name
FROM versions v
LEFT JOIN versions p ON p.dim_table = 'spu_info' AND p.day = v.day AND p.id = v.spu_id
LEFT JOIN versions t ON t.dim_table = 'base_trademark' AND t.day = v.day AND t.id = v.tm_id
LEFT JOIN versions c ON c.dim_table = 'base_category3' AND c.day = v.day AND c.id = v.category3_id
