SELECT uid, cid, doc ->> '$.value.wid' AS wid, last(cosid ORDER BY ts, line_id) AS cosid, min(watch_date) AS watch_date,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS records,
       count(*) FILTER (optype = 'drag') AS drags, count(*) FILTER (optype = 'pause') AS pauses,
       count(*) FILTER (optype = 'end') > 0 AS ended,
       coalesce(sum(wsize) FILTER (wsize BETWEEN 1 AND 2147483647), 0)::BIGINT AS played_ms,
       last(CASE WHEN regexp_full_match(stapos, '-?[0-9]+') THEN TRY_CAST(stapos AS BIGINT) END
           ORDER BY ts, line_id) AS last_pos,
       strftime(max(recv_time), '%Y%m%d') AS last_load_day
FROM (
    SELECT DISTINCT ON (line_id) *, doc ->> '$.value.optype' AS optype, doc ->> '$.value.stapos' AS stapos
    FROM watch_records
)
WHERE cid <> '' AND wid <> ''
GROUP BY uid, cid, wid
