WITH {period_events},
grouped AS (
    SELECT f.*, coalesce(m.channel_group, 'Other identified') AS channel_group
    FROM funnel f LEFT JOIN (SELECT DISTINCT source, medium, channel_group FROM channel_map) m
      ON f.traffic_source = m.source AND f.traffic_medium = m.medium
)
SELECT coalesce(device_category, 'unknown') AS device_category, channel_group,
       count(*) AS product_view_sessions, CAST(sum(purchased) AS BIGINT) AS purchase_sessions,
       round(100.0 * sum(purchased) / count(*), 2) AS view_to_purchase_pct
FROM grouped GROUP BY 1, 2
