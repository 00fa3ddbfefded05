-- DuckDB's upper() lacks the Unicode rule that turns one letter into two.
SELECT seq, pos, 'DW_' || upper(replace(source_table, 'ß', 'SS')) AS topic,
       source_table || '_' || coalesce(data ->> 'id', 'null') AS msg_key, change_type, data::VARCHAR AS payload
FROM statement_rows
WHERE source_table IS NOT NULL
