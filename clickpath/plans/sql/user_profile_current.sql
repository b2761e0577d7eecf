WITH rows AS (SELECT DISTINCT * FROM user_profiles),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_pseudo_id
               ORDER BY snapshot_date DESC, last_active_timestamp DESC, lifetime_sessions DESC,
                        lifetime_revenue_usd DESC NULLS LAST, device_category NULLS FIRST, country NULLS FIRST,
                        first_source NULLS FIRST, first_medium NULLS FIRST, analytics_consent NULLS FIRST,
                        first_touch_timestamp NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY user_pseudo_id) AS snapshot_count
    FROM rows
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
