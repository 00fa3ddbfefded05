SELECT seq, day::VARCHAR AS dt, ts, mid, doc ->> '$.common.uid' AS uid, doc ->> '$.common.ar' AS ar,
       doc ->> '$.common.ba' AS ba, doc ->> '$.common.ch' AS ch, doc ->> '$.common.md' AS md,
       doc ->> '$.common.os' AS os,
       doc ->> '$.common.vc' AS vc, coalesce((doc ->> 'start') <> '', false) AS is_start, page_id, during_time,
       coalesce(json_array_length(doc -> 'displays'), 0)::INTEGER AS display_count
FROM distinct_app_events
