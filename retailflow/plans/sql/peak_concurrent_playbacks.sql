WITH
running AS (
    SELECT DISTINCT (uid, cid, doc ->> '$.value.wid') AS playback, unnest(range(ts - (wsize + 999) // 1000, ts)) AS second
    FROM watch_records
    WHERE cid <> '' AND (doc ->> '$.value.wid') <> '' AND wsize BETWEEN 1 AND 2147483647
),
counted AS (SELECT *, count(*) OVER (PARTITION BY second) AS at_once FROM running)
SELECT strftime(make_timestamp(second * 1000000), '%Y-%m-%d %H:00:00') AS hour_start, max(at_once) AS peak,
       first(second ORDER BY at_once DESC, second) AS peak_ts, count(DISTINCT playback) AS playbacks,
       count(*) AS played_seconds
FROM counted
GROUP BY hour_start
