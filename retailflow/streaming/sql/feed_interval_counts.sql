SELECT feed, hour_start, sum(n)::BIGINT AS messages, count(*) AS busy_intervals, max(n) AS peak_messages,
       max(seq) AS last_seq
FROM (
    SELECT feed, strftime(recv_time, '%Y-%m-%d %H:00:00') AS hour_start, floor(epoch_us(recv_time) / 5000000) AS slot,
           count(*) AS n, max(seq) AS seq
    FROM (
        SELECT 'order_info' AS feed, seq, recv_time FROM order_info
        UNION ALL SELECT 'order_detail', seq, recv_time FROM order_detail
        UNION ALL SELECT 'app_log', seq, recv_time FROM app_log
        UNION ALL SELECT 'maxwell_log', seq, recv_time FROM maxwell_log
        UNION ALL SELECT 'canal_log', seq, recv_time FROM canal_log
    )
    GROUP BY ALL
)
GROUP BY ALL
