SELECT line_id, uid, coalesce(region, 'unknown') AS region, cid, doc ->> '$.value.cpid' AS cpid, cosid, wsize, ts,
       watch_date
FROM watch_records LEFT JOIN address_regions ON ip = (doc ->> 'ip')
