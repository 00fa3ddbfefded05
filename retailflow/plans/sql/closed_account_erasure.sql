WITH
closed AS (
    SELECT id FROM row_envelopes
    WHERE source_database = 'outlet' AND source_table = 'user_info' AND id IS NOT NULL AND ts IS NOT NULL
      AND change_type IN ('insert', 'update', 'delete', 'bootstrap-insert')
    GROUP BY id HAVING last(change_type ORDER BY ts, seq) = 'delete'
),
signed_in AS (
    SELECT seq, CASE WHEN regexp_full_match(doc ->> '$.common.uid', '-?[0-9]+')
                     THEN TRY_CAST(doc ->> '$.common.uid' AS BIGINT) END AS id
    FROM app_objects
)
SELECT 'user_info' AS source_table, seq, id AS user_id FROM user_info ANTI JOIN closed USING (id)
UNION ALL SELECT 'order_info', seq, CASE WHEN user_id NOT IN (FROM closed) THEN user_id END FROM order_info
UNION ALL SELECT 'app_log', seq, id FROM signed_in ANTI JOIN closed USING (id)
