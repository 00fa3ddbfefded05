WITH
times AS (
    SELECT 'order_info' AS feed, recv_time, coalesce(operate_time, create_time) AS text FROM order_info
    UNION ALL SELECT 'order_detail', recv_time, create_time FROM order_detail
),
epochs AS (
    SELECT 'app_log' AS feed, recv_time, 1000 AS unit, CASE WHEN json_valid(message) THEN message ->> 'ts' END AS text
    FROM app_log
    UNION ALL SELECT 'canal_log', recv_time, 1000, CASE WHEN json_valid(message) THEN message ->> 'es' END
    FROM canal_log
    UNION ALL SELECT 'maxwell_log', recv_time, 1, ts::VARCHAR FROM row_envelopes
    UNION ALL SELECT 'behavior_log', recv_time, 1, ts::VARCHAR FROM player_payloads
),
stamped AS (
    SELECT feed, recv_time, CASE WHEN strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                                 THEN epoch(TRY_CAST(text AS TIMESTAMP))::BIGINT END AS sent
    FROM times
    UNION ALL
    SELECT feed, recv_time, CASE WHEN regexp_full_match(text, '[0-9]+') THEN TRY_CAST(text AS BIGINT) // unit END
    FROM epochs
)
SELECT feed, count(*) AS messages, count(delay) AS dated, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay <= 5) AS within_five_seconds, count(*) FILTER (delay <= 60) AS within_minute,
       count(*) FILTER (delay <= 3600) AS within_hour, count(*) FILTER (delay <= 86400) AS within_day,
       count(*) FILTER (delay <= 259200) AS within_three_days, max(delay) AS longest_delay_seconds
FROM (
    SELECT feed, CASE WHEN sent BETWEEN 0 AND 4102444799 THEN epoch_us(recv_time) // 1000000 - sent END AS delay
    FROM stamped
)
GROUP BY feed
