WITH {period_events},
grouped AS (
    SELECT f.*, coalesce(m.channel_group, 'Other identified') AS channel_group
    FROM funnel f LEFT JOIN (SELECT DISTINCT source, medium, channel_group FROM channel_map) m
      ON f.traffic_source = m.source AND f.traffic_medium = m.medium
)
SELECT channel_group, count(*) AS product_view_sessions, CAST(sum(added_to_cart) AS BIGINT) AS cart_sessions,
       CAST(sum(began_checkout) AS BIGINT) AS checkout_sessions, CAST(sum(purchased) AS BIGINT) AS purchase_sessions,
       round(100.0 * sum(purchased) / count(*), 2) AS view_to_purchase_pct,
       round(sum(CASE WHEN purchased = 1 THEN session_revenue ELSE 0.0 END), 2) AS purchase_revenue_usd
FROM grouped GROUP BY channel_group
