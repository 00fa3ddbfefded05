WITH
by_row AS (
    SELECT source_table, id, lower(change_type) AS change_type, ts AS change_second FROM row_envelopes
    WHERE source_database = 'outlet'
),
by_statement AS (SELECT source_table, id, lower(change_type), es // 1000 FROM statement_rows
    WHERE source_database = 'outlet')
SELECT * FROM (
    SELECT *, 'canal_log' AS missing_from FROM (FROM by_row EXCEPT FROM by_statement)
    UNION ALL SELECT *, 'maxwell_log' FROM (FROM by_statement EXCEPT FROM by_row)
)
WHERE source_table IN ('order_info', 'order_detail') AND change_type IN ('insert', 'update', 'delete')
  AND id IS NOT NULL AND change_second IS NOT NULL
