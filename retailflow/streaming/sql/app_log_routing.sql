SELECT seq, CASE WHEN (doc ->> 'start') <> '' THEN 'start' ELSE 'event' END AS topic, message FROM app_objects
