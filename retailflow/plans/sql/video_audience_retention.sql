WITH
plays AS (
    SELECT uid, cid, wsize, TRY_CAST(doc ->> '$.value.stapos' AS BIGINT) AS stapos,
           TRY_CAST(doc ->> '$.value.vdsize' AS BIGINT) AS vdsize
    FROM watch_records
    WHERE cid <> '' AND regexp_full_match(doc ->> '$.value.stapos', '[0-9]+')
      AND regexp_full_match(doc ->> '$.value.vdsize', '[0-9]+')
),
tenths AS (
    SELECT *, unnest(range(1, 11))::INTEGER AS tenth FROM plays
    WHERE wsize BETWEEN 1 AND 2147483647 AND stapos BETWEEN 1 AND 2147483647 AND vdsize BETWEEN 1 AND 2147483647
)
SELECT cid, tenth,
       count(DISTINCT uid) FILTER ((stapos - wsize) * 10 < vdsize * tenth
           AND stapos * 10 > vdsize * (tenth - 1)) AS viewers,
       viewers / count(DISTINCT uid) AS share
FROM tenths
GROUP BY cid, tenth
