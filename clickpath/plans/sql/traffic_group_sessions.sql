WITH {period_events}
SELECT session_id, user_pseudo_id, device_category, traffic_source || ' / ' || traffic_medium AS source_medium,
       CASE traffic_source || ' / ' || traffic_medium
           WHEN '(direct) / (none)' THEN 'Direct'
           WHEN 'seekr / organic' THEN 'Search organic'
           WHEN 'seekr / cpc' THEN 'Search paid'
           WHEN 'store.example / referral' THEN 'Store referral'
           ELSE 'Other identified' END AS traffic_group,
       purchased
FROM funnel
WHERE traffic_source || ' / ' || traffic_medium <> '(data deleted) / (data deleted)'
  AND device_category IN ('desktop', 'mobile', 'tablet')
