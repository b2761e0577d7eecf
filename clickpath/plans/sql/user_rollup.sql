WITH {period_events}
SELECT s.user_pseudo_id, count(*) AS sessions, count(f.session_id) AS funnel_sessions,
       count(*) FILTER (WHERE f.purchased = 1) AS purchasing_sessions,
       sum(s.purchase_revenue_usd) AS purchase_revenue_usd,
       min(s.session_start_timestamp) AS first_session_start, max(s.session_start_timestamp) AS last_session_start
FROM sessions s LEFT JOIN funnel f ON f.session_id = s.session_id
WHERE s.user_pseudo_id IS NOT NULL
GROUP BY s.user_pseudo_id
