SELECT mid, day::VARCHAR AS dt, min(ts) AS ts FROM app_events GROUP BY ALL
