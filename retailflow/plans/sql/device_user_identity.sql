WITH RECURSIVE
sign_ins AS (SELECT DISTINCT mid, nullif(doc ->> '$.common.uid', '') AS uid FROM app_events WHERE mid <> 'mid_0'),
reach(mid, other) AS (
    SELECT mid, mid FROM sign_ins
    UNION
    SELECT r.mid, b.mid FROM reach r JOIN sign_ins a ON a.mid = r.other JOIN sign_ins b ON b.uid = a.uid
)
SELECT r.mid, min(other) AS group_id, count(DISTINCT other) AS group_devices, count(DISTINCT uid) AS group_users
FROM reach r JOIN sign_ins s ON s.mid = r.other
GROUP BY r.mid
