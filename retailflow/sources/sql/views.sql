WITH
app_objects AS (
    SELECT * FROM (SELECT *, CASE WHEN json_valid(message) THEN message::JSON END AS doc FROM app_log)
    WHERE json_type(doc) = 'OBJECT'
),
app_events AS (
    SELECT *, DATE '1970-01-01' + (ts // 86400000)::INTEGER AS day
    FROM (
        SELECT *, doc ->> '$.common.mid' AS mid,
               CASE WHEN regexp_full_match(doc ->> 'ts', '-?[0-9]+') THEN TRY_CAST(doc ->> 'ts' AS BIGINT) END AS ts
        FROM app_objects
    )
    WHERE mid <> '' AND ts BETWEEN 0 AND 4102444799999
),
distinct_app_events AS (
    SELECT *, doc ->> '$.page.page_id' AS page_id,
           CASE WHEN regexp_full_match(doc ->> '$.page.during_time', '-?[0-9]+')
                THEN TRY_CAST(doc ->> '$.page.during_time' AS BIGINT) END AS during_time
    FROM app_events
    QUALIFY row_number() OVER (PARTITION BY message ORDER BY seq) = 1
),
device_days AS (SELECT DISTINCT mid, day FROM app_events),
app_sessions AS (
    SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(page_id) AS page_views
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts, seq) AS session
        FROM (
            SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) > 1800000, true)::INTEGER AS opens
            FROM distinct_app_events
        )
    )
    GROUP BY mid, session
),

player_lines AS (
    SELECT *, CASE WHEN len(fields) = 10 THEN fields[10] END AS form,
           NOT contains(regexp_replace(form, '%[0-9A-Fa-f]{2}', '', 'g'), '%') AS decodes
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM behavior_log)
),
player_payloads AS (
    SELECT *, nullif(doc ->> 'uid', '') AS uid,
           CASE WHEN regexp_full_match(doc ->> 'ts', '-?[0-9]+') THEN TRY_CAST(doc ->> 'ts' AS BIGINT)
                WHEN strftime(TRY_CAST(doc ->> 'ts' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = (doc ->> 'ts')
                THEN epoch(TRY_CAST(doc ->> 'ts' AS TIMESTAMP))::BIGINT END AS ts
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
        FROM (
            SELECT *, regexp_extract(url_decode(replace(CASE WHEN decodes THEN form END, '+', ' ')),
                       '(?s)\{.*') AS payload
            FROM player_lines
        )
    )
),
watch_records AS (
    SELECT *, strftime(DATE '1970-01-01' + (ts // 86400)::INTEGER, '%Y%m%d') AS watch_date,
           doc ->> '$.value.cid' AS cid, doc ->> '$.value.cosid' AS cosid,
           CASE WHEN regexp_full_match(doc ->> '$.value.wsize', '-?[0-9]+')
                THEN TRY_CAST(doc ->> '$.value.wsize' AS BIGINT) END AS wsize
    FROM player_payloads
    WHERE uid IS NOT NULL AND ts BETWEEN 0 AND 4102444799
),
address_regions AS (
    SELECT ip, first(region_name ORDER BY ip_start DESC) AS region
    FROM (
        SELECT ip, ((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4] AS address
        FROM (SELECT DISTINCT doc ->> 'ip' AS ip, TRY_CAST(string_split(ip, '.') AS BIGINT[]) AS part
            FROM watch_records)
        WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(part) <= 255
    )
    JOIN ip_ranges ON address BETWEEN ip_start AND ip_end
    GROUP BY ip
),
activity_lines AS (
    SELECT * FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM activity_log) WHERE len(f) = 17
),
member_events AS (
    SELECT * EXCLUDE (line_no), strftime(DATE '1970-01-01' + (event_time // 86400)::INTEGER, '%Y%m%d') AS dt
    FROM (
        SELECT line_no, f[1] AS uid, f[2] AS nickname, f[3] AS gender, TRY_CAST(f[4] AS INTEGER) AS level,
               TRY_CAST(f[5] AS INTEGER) AS is_vip, f[6] AS os, f[7] AS channel, f[8] AS network, f[9] AS ip,
               regexp_replace(f[10], '([0-9]{3})[0-9]{4}([0-9]{4})', '\1****\2', 'g') AS phone, f[11] AS video_id,
               TRY_CAST(f[12] AS INTEGER) AS video_length, TRY_CAST(f[13] AS INTEGER) AS start_pos,
               TRY_CAST(f[14] AS BIGINT) AS end_pos, f[15] AS app_version, f[16] AS event_key,
               TRY_CAST(f[17] AS BIGINT) AS event_time
        FROM activity_lines
        WHERE regexp_full_match(concat_ws(chr(9), f[4], f[5], f[12], f[13], f[14], f[17]), '-?[0-9]+(\t-?[0-9]+){5}')
    )
    WHERE level IS NOT NULL AND is_vip IS NOT NULL AND video_length IS NOT NULL AND start_pos IS NOT NULL
      AND end_pos IS NOT NULL AND event_time BETWEEN 0 AND 4102444799
    QUALIFY row_number() OVER (PARTITION BY uid, event_key, event_time ORDER BY line_no) = 1
),

row_envelopes AS (
    SELECT *, doc ->> 'database' AS source_database, doc ->> 'table' AS source_table, doc ->> 'type' AS change_type,
           coalesce(change_type IN ('bootstrap-start', 'bootstrap-complete'), false) AS is_marker,
           CASE WHEN json_type(doc -> 'data') = 'OBJECT' THEN doc -> 'data' END AS data,
           CASE WHEN regexp_full_match(doc ->> 'ts', '-?[0-9]+')
               AND TRY_CAST(doc ->> 'ts' AS BIGINT) BETWEEN 0 AND 4102444799
                THEN TRY_CAST(doc ->> 'ts' AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(data ->> 'id', '-?[0-9]+') THEN TRY_CAST(data ->> 'id' AS BIGINT) END AS id
    FROM (SELECT *, CASE WHEN json_valid(message) THEN message::JSON END AS doc FROM maxwell_log)
),
feed_activity AS (
    SELECT recv_time, ts, data ->> 'dag_id' AS mid, DATE '1970-01-01' + (ts // 86400)::INTEGER AS day
    FROM row_envelopes
    WHERE source_database = 'airflowpy' AND source_table = 'dag' AND (data ->> 'dag_id') <> '' AND ts IS NOT NULL
),
statement_rows AS (
    SELECT *, doc ->> 'database' AS source_database, doc ->> 'table' AS source_table, doc ->> 'type' AS change_type,
           CASE WHEN regexp_full_match(doc ->> 'es', '-?[0-9]+')
               AND TRY_CAST(doc ->> 'es' AS BIGINT) BETWEEN 0 AND 4102444799999
                THEN TRY_CAST(doc ->> 'es' AS BIGINT) END AS es,
           CASE WHEN regexp_full_match(data ->> 'id', '-?[0-9]+') THEN TRY_CAST(data ->> 'id' AS BIGINT) END AS id
    FROM (
        SELECT seq, doc, unnest(doc -> '$.data[*]') AS data, unnest(range(len(doc -> '$.data[*]')))::INTEGER AS pos
        FROM (SELECT seq, CASE WHEN json_valid(message) THEN message::JSON END AS doc FROM canal_log)
    )
    WHERE json_type(data) = 'OBJECT'
),

current_orders AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
                    AND create_time >= '1970' AND create_time < '2100'
                        THEN TRY_CAST(create_time AS TIMESTAMP) END AS created,
           strftime(created, '%Y-%m-%d') AS dt
    FROM order_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, seq DESC) = 1
),
dated_orders AS (SELECT * FROM current_orders WHERE created IS NOT NULL),
status_entries AS (
    SELECT id, seq, order_status, epoch(TRY_CAST(time AS TIMESTAMP))::BIGINT AS second
    FROM (SELECT *, coalesce(operate_time, create_time) AS time FROM order_info)
    WHERE order_status IS NOT NULL AND strftime(TRY_CAST(time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time
      AND time >= '1970' AND time < '2100'
    QUALIFY row_number() OVER (PARTITION BY id, order_status ORDER BY time, seq) = 1
),
current_lines AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time
                    AND create_time >= '1970' AND create_time < '2100'
                        THEN TRY_CAST(create_time AS TIMESTAMP) END AS created,
           coalesce(order_price::VARCHAR::DECIMAL(18, 2) * sku_num, 0)::DECIMAL(20, 2) AS line_amount
    FROM order_detail
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
current_users AS (
    SELECT * EXCLUDE (age), CASE WHEN age < 20 THEN '20-' WHEN age > 30 THEN '30+' END AS age_group,
           CASE WHEN gender = 'M' THEN 'man' ELSE 'female' END AS gender_name
    FROM (
        SELECT *, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthday >= '0001'
                        AND TRY_CAST(birthday AS DATE) IS NOT NULL
                       THEN floor((20230228 - TRY_CAST(replace(birthday, '-', '') AS INTEGER)) / 10000) END AS age
        FROM user_info
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
    )
),
current_spus AS (SELECT * FROM spu_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
current_base AS (
    SELECT * FROM base_info WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC) = 1
),
provinces AS (SELECT * FROM current_base WHERE source_table = 'base_province'),
categories AS (SELECT * FROM current_base WHERE source_table = 'base_category3'),
trademarks AS (SELECT * FROM current_base WHERE source_table = 'base_trademark'),
current_skus AS (
    SELECT s.*, c.name AS category3_name, c.category2_id, p.spu_name, t.name AS tm_name
    FROM (SELECT * FROM sku_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) s
    LEFT JOIN categories c ON c.id = s.category3_id
    LEFT JOIN current_spus p ON p.id = s.spu_id
    LEFT JOIN trademarks t ON t.id = s.tm_id
),
order_facts AS (
    SELECT o.*,
           CASE WHEN o.user_id IS NOT NULL AND created IS NOT NULL
                 AND row_number() OVER (PARTITION BY o.user_id ORDER BY created NULLS LAST, o.id) = 1
                THEN '1' ELSE '0' END AS if_first_order,
           p.name AS province_name, p.area_code AS province_area_code,
           u.age_group AS user_age_group, u.gender_name AS user_gender
    FROM current_orders o
    LEFT JOIN provinces p ON p.id = o.province_id
    LEFT JOIN current_users u ON u.id = o.user_id
),
wide_rows AS (
    SELECT d.id AS order_detail_id, o.id AS order_id, order_status, o.create_time, user_id, sku_id,
           order_price AS sku_price, sku_num, d.sku_name, benefit_reduce_amount, original_total_amount, feight_fee,
           final_total_amount,
           coalesce(final_total_amount * order_price * sku_num / nullif(original_total_amount, 0),
               0) AS final_detail_amount,
           if_first_order, province_name, province_area_code, user_age_group, user_gender, dt,
           spu_id, tm_id, category3_id, spu_name, tm_name, category3_name
    FROM current_lines d
    JOIN order_facts o ON o.id = d.order_id AND abs(epoch(d.created) - epoch(o.created)) <= 10
    LEFT JOIN current_skus s ON s.id = d.sku_id
),
baskets AS (SELECT DISTINCT order_id, sku_id FROM current_lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
