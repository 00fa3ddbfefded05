SELECT watch_date, cosid, count(*) AS records, count(DISTINCT uid) AS watchers,
       count(DISTINCT nullif(cid, '')) AS videos,
       coalesce(sum(wsize) FILTER (wsize BETWEEN 1 AND 2147483647), 0)::BIGINT AS played_ms
FROM (SELECT DISTINCT line_id, watch_date, cosid, uid, cid, wsize FROM watch_records WHERE cosid <> '')
GROUP BY ALL
