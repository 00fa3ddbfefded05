SELECT *, devices / sum(devices) OVER (PARTITION BY dt) AS share
FROM (
    SELECT day::VARCHAR AS dt, doc ->> '$.common.ch' AS channel, doc ->> '$.common.vc' AS version, count(*) AS devices
    FROM (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY mid, day ORDER BY ts, seq) = 1)
    GROUP BY ALL
)
