SELECT source_database, source_table, field, count(*) AS messages, count(*) FILTER (value IS NULL) AS null_values,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT source_database, source_table, ts, unnest(json_keys(data)) AS field, unnest(data ->> '$.*') AS value
    FROM row_envelopes
    WHERE source_database IS NOT NULL AND source_table IS NOT NULL
)
GROUP BY ALL
