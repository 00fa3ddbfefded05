SELECT id, row_number() OVER history::INTEGER AS version, user_level, birthday, gender, recv_time AS valid_from,
       lead(recv_time) OVER history AS valid_to, lead(seq) OVER history IS NULL AS is_current
FROM (
    SELECT * FROM user_info
    QUALIFY lag([user_level, birthday, gender]) OVER (PARTITION BY id ORDER BY seq) IS DISTINCT FROM [user_level,
        birthday, gender]
)
WINDOW history AS (PARTITION BY id ORDER BY seq)
