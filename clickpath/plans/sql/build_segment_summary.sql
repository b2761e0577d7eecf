WITH {period_events},
labelled AS (
    SELECT 'Device category' AS segment_type, coalesce(device_category, 'unknown') AS segment_value, * FROM funnel
    UNION ALL
    SELECT 'First-user source / medium', traffic_source || ' / ' || traffic_medium, * FROM funnel
),
agg AS (
    SELECT segment_type, segment_value,
           count(*) AS v, sum(added_to_cart) AS c, sum(began_checkout) AS k, sum(purchased) AS p,
           sum(CASE WHEN purchased = 1 THEN session_revenue ELSE 0.0 END) AS rev
    FROM labelled GROUP BY segment_type, segment_value
)
SELECT segment_type, segment_value,
       v AS product_view_sessions, CAST(c AS BIGINT) AS cart_sessions, CAST(k AS BIGINT) AS checkout_sessions,
       CAST(p AS BIGINT) AS purchase_sessions,
       round(100.0 * c / nullif(v, 0), 2) AS view_to_cart_conversion_pct,
       round(100.0 * k / nullif(c, 0), 2) AS cart_to_checkout_conversion_pct,
       round(100.0 * p / nullif(k, 0), 2) AS checkout_to_purchase_conversion_pct,
       round(100.0 * p / nullif(v, 0), 2) AS view_to_purchase_conversion_pct,
       CAST(v - c AS BIGINT) AS view_to_cart_dropoff_sessions,
       round(100.0 * (v - c) / nullif(v, 0), 2) AS view_to_cart_dropoff_pct,
       round(rev, 2) AS purchase_revenue_usd,
       round(rev / nullif(v, 0), 2) AS revenue_per_product_view_session_usd
FROM agg WHERE v >= 500
