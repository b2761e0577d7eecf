WITH {period_events},
sample AS (
    SELECT user_pseudo_id, device_category, purchased,
           CASE traffic_source || ' / ' || traffic_medium
               WHEN '(direct) / (none)' THEN 'Direct'
               WHEN 'seekr / organic' THEN 'Search organic'
               WHEN 'seekr / cpc' THEN 'Search paid'
               WHEN 'store.example / referral' THEN 'Store referral'
               ELSE 'Other identified' END AS source_group
    FROM funnel
    WHERE traffic_source || ' / ' || traffic_medium <> '(data deleted) / (data deleted)'
      AND device_category IN ('desktop', 'mobile', 'tablet')
)
SELECT device_category, source_group, purchased, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users
FROM sample GROUP BY ALL
