WITH {period_events},
weekly AS (SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start, * FROM sessions),
expanded AS (
    SELECT week_start, 'all' AS dimension, 'all' AS dimension_value, * FROM weekly
    UNION ALL SELECT week_start, 'device', coalesce(device_category, 'unknown'), * FROM weekly
    UNION ALL SELECT week_start, 'source_medium', traffic_source || ' / ' || traffic_medium, * FROM weekly
)
SELECT week_start, dimension, dimension_value, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (WHERE viewed_item = 1) AS view_sessions,
       count(*) FILTER (WHERE purchased = 1) AS purchase_sessions,
       sum(purchase_revenue_usd) AS purchase_revenue_usd,
       round(sum(purchase_revenue_usd) / count(*), 2) AS revenue_per_session
FROM expanded GROUP BY 1, 2, 3
