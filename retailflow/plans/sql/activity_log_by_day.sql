SELECT * FROM member_events
