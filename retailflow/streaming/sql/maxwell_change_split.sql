SELECT seq, 'ODS_T_' || upper(source_table) AS topic, source_table || '_' || coalesce(data ->> 'id', 'null') AS msg_key,
       change_type, data::VARCHAR AS payload
FROM row_envelopes
WHERE source_table IN ('order_info', 'order_detail') AND NOT is_marker AND len(json_keys(data)) > 0
