WITH
plays AS (
    SELECT uid, cid, greatest(stapos - wsize, 0) AS first_ms, stapos AS last_ms,
           max(vdsize) OVER (PARTITION BY uid, cid) AS video_ms
    FROM (
        SELECT uid, cid, wsize, TRY_CAST(doc ->> '$.value.stapos' AS BIGINT) AS stapos,
               TRY_CAST(doc ->> '$.value.vdsize' AS BIGINT) AS vdsize
        FROM watch_records
        WHERE cid <> '' AND regexp_full_match(doc ->> '$.value.stapos', '[0-9]+')
            AND regexp_full_match(doc ->> '$.value.vdsize', '[0-9]+')
    )
    WHERE stapos BETWEEN 1 AND 2147483647 AND wsize BETWEEN 1 AND 2147483647 AND vdsize BETWEEN 1 AND 2147483647
),
borders AS (
    SELECT uid, cid, video_ms, least(unnest([first_ms, last_ms]), video_ms) AS position, unnest([1, -1]) AS step
    FROM plays
),
stretches AS (
    SELECT uid, cid, video_ms, sum(sum(step)) OVER along AS depth, lead(position) OVER along - position AS width
    FROM borders
    GROUP BY uid, cid, video_ms, position
    WINDOW along AS (PARTITION BY uid, cid ORDER BY position)
)
SELECT uid, cid, video_ms, coalesce(sum(width) FILTER (depth > 0), 0)::BIGINT AS covered_ms,
       covered_ms / video_ms AS coverage
FROM stretches
GROUP BY uid, cid, video_ms
