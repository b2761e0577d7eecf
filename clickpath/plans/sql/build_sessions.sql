WITH {period_events}
SELECT * FROM sessions
