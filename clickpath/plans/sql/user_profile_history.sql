WITH rows AS (SELECT DISTINCT * FROM user_profiles),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_pseudo_id, snapshot_date
               ORDER BY last_active_timestamp DESC, lifetime_sessions DESC,
                        lifetime_revenue_usd DESC NULLS LAST, device_category NULLS FIRST, country NULLS FIRST,
                        first_source NULLS FIRST, first_medium NULLS FIRST, analytics_consent NULLS FIRST,
                        first_touch_timestamp NULLS FIRST) AS rn
    FROM rows
),
days AS (SELECT * FROM ranked WHERE rn = 1)
SELECT user_pseudo_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY user_pseudo_id ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY user_pseudo_id ORDER BY snapshot_date) IS NULL AS is_current,
       last_active_timestamp, lifetime_sessions, lifetime_revenue_usd, device_category, country, analytics_consent
FROM days
