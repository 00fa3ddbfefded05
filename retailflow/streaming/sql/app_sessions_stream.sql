SELECT * FROM app_sessions
