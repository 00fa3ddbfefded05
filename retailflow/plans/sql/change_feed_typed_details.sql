SELECT seq, change_type, id, TRY_CAST(data ->> 'order_id' AS BIGINT) AS order_id,
       TRY_CAST(data ->> 'sku_id' AS BIGINT) AS sku_id,
       TRY_CAST(data ->> 'order_price' AS DOUBLE) AS order_price, TRY_CAST(data ->> 'sku_num' AS BIGINT) AS sku_num,
       data ->> 'sku_name' AS sku_name, data ->> 'create_time' AS create_time
FROM row_envelopes
WHERE source_table = 'order_detail' AND NOT is_marker AND id IS NOT NULL
  AND coalesce(regexp_full_match(data ->> 'order_price', '-?[0-9]+(\.[0-9]+)?'), true)
  AND len(list_filter(data ->> ['$.order_id', '$.sku_id', '$.sku_num'],
          lambda text: text IS NOT NULL
              AND NOT (regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL))) = 0
