WITH {period_events}
SELECT * EXCLUDE (session_revenue) FROM funnel
