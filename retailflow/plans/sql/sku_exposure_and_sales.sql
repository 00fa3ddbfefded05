SELECT sku_id, coalesce(impressions, 0) AS impressions, coalesce(devices, 0) AS devices, coalesce(lines, 0) AS lines,
       coalesce(units, 0)::BIGINT AS units
FROM (
    SELECT TRY_CAST(display ->> 'item' AS BIGINT) AS sku_id, count(*) AS impressions, count(DISTINCT mid) AS devices
    FROM (SELECT mid, unnest(doc -> '$.displays[*]') AS display FROM distinct_app_events)
    WHERE (display ->> 'item_type') = 'sku_id' AND regexp_full_match(display ->> 'item', '-?[0-9]+')
    GROUP BY ALL
)
FULL JOIN (SELECT sku_id, count(*) AS lines, sum(sku_num) AS units FROM current_lines GROUP BY sku_id) USING (sku_id)
WHERE sku_id IS NOT NULL
