WITH {period_events},
expanded AS (
    SELECT session_date, 'all' AS dimension, 'all' AS dimension_value, * FROM sessions
    UNION ALL SELECT session_date, 'device', coalesce(device_category, 'unknown'), * FROM sessions
    UNION ALL SELECT session_date, 'source_medium', traffic_source || ' / ' || traffic_medium, * FROM sessions
)
SELECT session_date, dimension, dimension_value, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (WHERE viewed_item = 1) AS view_sessions,
       count(*) FILTER (WHERE purchased = 1) AS purchase_sessions,
       sum(purchase_revenue_usd) AS purchase_revenue_usd,
       round(sum(purchase_revenue_usd) / count(*), 2) AS revenue_per_session
FROM expanded GROUP BY 1, 2, 3
