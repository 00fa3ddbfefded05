SELECT dt, is_vip, count(DISTINCT uid) AS members, count(*) FILTER (event_key = 'play_video') AS plays,
       count(*) FILTER (event_key = 'finish_video') AS finishes, finishes / nullif(plays, 0) AS completion
FROM member_events
GROUP BY dt, is_vip
